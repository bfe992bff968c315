-- Each reference of each transaction row that is valid in its extract: whether the row is loaded, extract by extract,
-- and whether what it names has been loaded by then.
WITH named AS (
    SELECT 'fact_sales' AS fact_table, source_row_id, extract_date,
           unnest(['raw_stores', 'raw_products', 'raw_customers', 'raw_promotions', 'raw_channels']) AS source_table,
           unnest([store_id, product_id, customer_id, coalesce(promotion_id, 'NONE'), channel_id]) AS source_id
    FROM sale_rows WHERE valid_in_extract
    UNION ALL SELECT 'fact_online_orders', source_row_id, extract_date,
        unnest(['raw_customers', 'raw_fulfilment_centers', 'raw_channels']),
        unnest([customer_id, fulfilment_center_id, channel_id])
    FROM order_rows WHERE valid_in_extract
    UNION ALL SELECT 'fact_inventory_daily', source_row_id, extract_date,
        unnest(['raw_stores', 'raw_products']), unnest([store_id, product_id])
    FROM stock_rows WHERE valid_in_extract
    UNION ALL SELECT 'fact_delivery_performance', source_row_id, extract_date, 'raw_online_orders', online_order_id
    FROM delivery_rows WHERE valid_in_extract
    UNION ALL SELECT 'fact_procurement', source_row_id, extract_date,
        unnest(['raw_suppliers', 'raw_products']), unnest([supplier_id, product_id])
    FROM purchase_rows WHERE valid_in_extract
), first_seen AS (
    SELECT source_table, source_id, min(extract_date) AS first_extract FROM staging_verdicts
    WHERE valid_in_extract GROUP BY ALL
)
SELECT named.*,
       (fact_table, source_row_id) IN (SELECT (fact_table, source_row_id) FROM incremental_fact_append) AS is_loaded,
       coalesce(first_extract <= extract_date
           OR source_id = if(source_table = 'raw_promotions', 'NONE', 'UNKNOWN') AND source_table != 'raw_online_orders',
           false) AS is_found
FROM named LEFT JOIN first_seen USING (source_table, source_id)
