-- Each date in each raw row, with the row's validity in a rebuild and in its own extract.
WITH dates AS (
    SELECT 'raw_stores' AS source_table, source_row_id, [open_date_key] AS date_keys FROM store_rows
    UNION ALL SELECT 'raw_customers', source_row_id, [join_date_key] FROM customer_rows
    UNION ALL SELECT 'raw_promotions', source_row_id, [start_date_key, end_date_key] FROM promotion_rows
    UNION ALL SELECT 'raw_sales_transactions', source_row_id, [day_key(transaction_date)] FROM sale_rows
    UNION ALL SELECT 'raw_online_orders', source_row_id, [day_key(order_date)] FROM order_rows
    UNION ALL SELECT 'raw_inventory_movements', source_row_id, [day_key(snapshot_date)] FROM stock_rows
    UNION ALL SELECT 'raw_delivery_logs', source_row_id,
        [day_key(promised_delivery_date), day_key(actual_delivery_date)]
    FROM delivery_rows
    UNION ALL SELECT 'raw_purchase_orders', source_row_id,
        [day_key(purchase_order_date), day_key(expected_receipt_date), day_key(actual_receipt_date)]
    FROM purchase_rows
)
SELECT * FROM (
    SELECT unnest(date_keys) AS date_key, extract_date, error_reason = '' AS is_valid, valid_in_extract
    FROM dates JOIN staging_verdicts USING (source_table, source_row_id)
) WHERE date_key > 0
