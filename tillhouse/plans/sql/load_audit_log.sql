WITH processes (process_name, sources, targets) AS (VALUES
    ('load_dim_store', ['trf_stores'], ['dim_store']),
    ('load_dim_product', ['trf_products'], ['dim_product']),
    ('load_dim_customer', ['trf_customers'], ['dim_customer']),
    ('load_supporting_dimensions', ['trf_promotions', 'trf_channels', 'trf_suppliers', 'trf_fulfilment_centers'],
     ['dim_promotion', 'dim_channel', 'dim_supplier', 'dim_fulfilment_center']),
    ('load_fact_sales', ['trf_sales'], ['fact_sales']),
    ('load_fact_online_orders', ['trf_online_orders'], ['fact_online_orders']),
    ('load_fact_inventory_daily', ['trf_inventory'], ['fact_inventory_daily']),
    ('load_fact_delivery_performance', ['trf_delivery'], ['fact_delivery_performance']),
    ('load_fact_procurement', ['trf_procurement'], ['fact_procurement'])
)
SELECT 'transform_layer' AS process_name, count(*) AS rows_extracted,
       count(*) FILTER (error_reason = '') AS rows_loaded, count(*) FILTER (error_reason != '') AS rows_rejected,
       'SUCCESS' AS status
FROM staging_verdicts
UNION ALL
SELECT process_name,
       (SELECT sum(row_count) FROM warehouse_rebuild WHERE list_contains(sources, table_name))::BIGINT,
       (SELECT sum(row_count) FROM warehouse_rebuild WHERE list_contains(targets, table_name))::BIGINT,
       (SELECT count(*) FROM lookup_issue_log WHERE list_contains(sources, source_table)),
       'SUCCESS'
FROM processes
