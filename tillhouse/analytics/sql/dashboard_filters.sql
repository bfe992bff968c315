SELECT 'sales' AS dataset, transaction_id AS source_id, full_date, net_sales::DOUBLE AS amount FROM selected_sales
UNION ALL SELECT 'online_orders', online_order_id, full_date, total_order_value FROM selected_orders
UNION ALL SELECT 'delivery', delivery_id, actual_delivery_date, delay_hours FROM selected_deliveries
UNION ALL SELECT 'inventory', inventory_record_id, full_date, closing_stock FROM selected_stock
