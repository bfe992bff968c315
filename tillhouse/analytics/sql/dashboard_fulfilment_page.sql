WITH panels (panel, label, measures, figures) AS (
    SELECT 'kpi', 'all', ['orders', 'total_order_value', 'fulfilment_rate_pct'],
           [count(*), sum(total_order_value), 100 * avg(fulfilled_flag)]
    FROM selected_orders
    UNION ALL SELECT 'kpi', 'all', ['on_time_delivery_pct', 'avg_delay_hours'],
        [100 * avg(on_time_flag), avg(delay_hours)]
    FROM selected_deliveries
    UNION ALL SELECT 'order_status', order_status, ['orders', 'total_order_value'], [count(*), sum(total_order_value)]
    FROM selected_orders GROUP BY order_status
    UNION ALL SELECT if(delivery_partner IS NULL, 'center', 'partner'),
        coalesce(delivery_partner, fulfilment_center_name),
        ['deliveries', 'on_time_delivery_pct', 'avg_delay_hours'],
        [count(*), mean_percent(on_time_flag), avg(delay_hours)]
    FROM selected_deliveries GROUP BY GROUPING SETS ((delivery_partner), (fulfilment_center_name))
    UNION ALL (
        SELECT 'inventory', concat_ws('|', region, store_name, category),
               ['total_closing_stock', 'total_abs_stock_variance', 'avg_shrinkage_pct'],
               [sum(closing_stock), sum(stock_variance_abs), mean_percent(shrinkage_rate)]
        FROM selected_stock GROUP BY region, store_name, category
        ORDER BY sum(stock_variance_abs) DESC, region, store_name, category LIMIT 20
    )
)
SELECT * REPLACE (coalesce(value, 0) AS value)
FROM (SELECT panel, label, unnest(measures) AS measure, unnest(figures) AS value FROM panels)
