SELECT view_name, row_count, first_date, last_date, coalesce(total, 0)::DOUBLE AS check_total
FROM (
    SELECT 'vw_cube_sales', count(*), min(full_date), max(full_date), sum(net_sales)::DOUBLE FROM sale_facts
    UNION ALL SELECT 'vw_cube_online_orders', count(*), min(full_date), max(full_date), sum(total_order_value)
    FROM order_facts
    UNION ALL SELECT 'vw_cube_inventory', count(*), min(full_date), max(full_date), sum(closing_stock) FROM stock_facts
    UNION ALL SELECT 'vw_cube_delivery', count(*), min(actual_delivery_date), max(actual_delivery_date),
        sum(delay_minutes)
    FROM cube_delivery
    UNION ALL SELECT 'vw_cube_procurement', count(*), min(full_date), max(full_date), sum(purchase_amount)
    FROM purchase_facts
) AS measured (view_name, row_count, first_date, last_date, total)
