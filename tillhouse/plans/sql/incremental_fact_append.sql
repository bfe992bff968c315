SELECT * FROM (
    SELECT 'fact_sales' AS fact_table, transaction_id AS source_id, extract_date, source_row_id
    FROM sale_rows WHERE valid_in_extract
    UNION ALL SELECT 'fact_online_orders', online_order_id, extract_date, source_row_id
    FROM order_rows WHERE valid_in_extract
    UNION ALL SELECT 'fact_inventory_daily', inventory_record_id, extract_date, source_row_id
    FROM stock_rows WHERE valid_in_extract
    UNION ALL SELECT 'fact_procurement', purchase_order_id, extract_date, source_row_id
    FROM purchase_rows WHERE valid_in_extract
    UNION ALL SELECT 'fact_delivery_performance', delivery_id, d.extract_date, d.source_row_id
    FROM delivery_rows AS d
    SEMI JOIN order_rows AS o
        ON o.online_order_id = d.online_order_id AND o.valid_in_extract AND o.extract_date <= d.extract_date
    WHERE d.valid_in_extract
)
QUALIFY extract_date = min(extract_date) OVER (PARTITION BY fact_table, source_id)
