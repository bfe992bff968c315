SELECT 'fact_sales' AS table_name,
       (SELECT count(*) FROM sale_rows
        WHERE least(quantity, gross_sale, discount_amount, gross_sale - discount_amount, sales_cost) < 0)
           AS staged_negative_rows,
       (SELECT count(*) FROM sale_facts
        WHERE least(quantity_sold, total_sales_amount, discount_amount, net_sales, sales_cost) < 0) AS negative_rows
UNION ALL SELECT 'fact_online_orders',
    (SELECT count(*) FROM order_rows WHERE least(item_count, order_value, delivery_fee) < 0),
    (SELECT count(*) FROM order_facts WHERE least(item_count, order_value, delivery_fee, total_order_value) < 0)
UNION ALL SELECT 'fact_inventory_daily',
    (SELECT count(*) FROM stock_rows WHERE least(opening_stock, stock_in, stock_out, stock_loss, closing_stock) < 0),
    (SELECT count(*) FROM stock_facts WHERE least(opening_stock, stock_in, stock_out, stock_loss, closing_stock) < 0)
UNION ALL SELECT 'fact_delivery_performance',
    (SELECT count(*) FROM delivery_rows WHERE delivery_time_minutes < 0),
    (SELECT count(*) FROM load_fact_delivery_performance WHERE least(delivery_time_minutes, delay_minutes) < 0)
UNION ALL SELECT 'fact_procurement',
    (SELECT count(*) FROM purchase_rows WHERE least(ordered_qty, received_qty, purchase_amount) < 0),
    (SELECT count(*) FROM purchase_facts WHERE least(ordered_qty, received_qty, purchase_amount) < 0)
