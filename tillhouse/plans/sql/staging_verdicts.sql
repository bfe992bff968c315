SELECT * FROM master_verdicts
UNION ALL SELECT 'raw_sales_transactions', source_row_id, extract_date, transaction_id, error_reason, valid_in_extract
FROM sale_rows
UNION ALL SELECT 'raw_online_orders', source_row_id, extract_date, online_order_id, error_reason, valid_in_extract
FROM order_rows
UNION ALL SELECT 'raw_inventory_movements', source_row_id, extract_date, inventory_record_id, error_reason,
    valid_in_extract
FROM stock_rows
UNION ALL SELECT 'raw_delivery_logs', source_row_id, extract_date, delivery_id, error_reason, valid_in_extract
FROM delivery_rows
UNION ALL SELECT 'raw_purchase_orders', source_row_id, extract_date, purchase_order_id, error_reason, valid_in_extract
FROM purchase_rows
