SELECT table_name, count(source_row_id) AS row_count
FROM (VALUES
    ('trf_stores', 'raw_stores'), ('trf_products', 'raw_products'), ('trf_customers', 'raw_customers'),
    ('trf_promotions', 'raw_promotions'), ('trf_channels', 'raw_channels'), ('trf_suppliers', 'raw_suppliers'),
    ('trf_fulfilment_centers', 'raw_fulfilment_centers'), ('trf_sales', 'raw_sales_transactions'),
    ('trf_online_orders', 'raw_online_orders'), ('trf_inventory', 'raw_inventory_movements'),
    ('trf_delivery', 'raw_delivery_logs'), ('trf_procurement', 'raw_purchase_orders')
) AS listed (table_name, raw_table)
LEFT JOIN staging_verdicts ON source_table = raw_table AND error_reason = ''
GROUP BY table_name
UNION ALL SELECT 'dim_date', count(*) FROM load_dim_date
UNION ALL SELECT 'dim_store', count(*) FROM store_members
UNION ALL SELECT 'dim_product', count(*) FROM product_members
UNION ALL SELECT 'dim_customer', count(*) FROM customer_members
UNION ALL SELECT 'dim_promotion', count(*) FROM promotion_members
UNION ALL SELECT 'dim_channel', count(*) FROM channel_members
UNION ALL SELECT 'dim_supplier', count(*) FROM supplier_members
UNION ALL SELECT 'dim_fulfilment_center', count(*) FROM fulfilment_center_members
UNION ALL SELECT 'fact_sales', count(*) FROM sale_facts
UNION ALL SELECT 'fact_online_orders', count(*) FROM order_facts
UNION ALL SELECT 'fact_inventory_daily', count(*) FROM stock_facts
UNION ALL SELECT 'fact_delivery_performance', count(*) FROM load_fact_delivery_performance
UNION ALL SELECT 'fact_procurement', count(*) FROM purchase_facts
