WITH panels (panel, label, measures, figures) AS (
    SELECT 'kpi', 'all', ['net_sales', 'gross_margin_pct', 'transactions'],
           [sum(net_sales), 100 * sum(gross_profit)::DOUBLE / nullif(sum(net_sales), 0), count(*)]
    FROM selected_sales
    UNION ALL SELECT 'kpi', 'all', ['online_order_value', 'fulfilment_rate_pct'],
        [sum(total_order_value), 100 * avg(fulfilled_flag)]
    FROM selected_orders
    UNION ALL SELECT 'kpi', 'all', ['on_time_delivery_pct'], [100 * avg(on_time_flag)] FROM selected_deliveries
    UNION ALL SELECT 'kpi', 'all', ['shrinkage_pct'], [100 * avg(shrinkage_rate)] FROM selected_stock
    UNION ALL SELECT 'month', year_month, ['net_sales', 'gross_profit'], [sum(net_sales), sum(gross_profit)]
    FROM selected_sales GROUP BY year_month
    UNION ALL SELECT 'channel_type', channel_type, ['net_sales', 'transactions'], [sum(net_sales), count(*)]
    FROM selected_sales GROUP BY channel_type
    UNION ALL SELECT 'channel', channel_name, ['net_sales', 'gross_profit'], [sum(net_sales), sum(gross_profit)]
    FROM selected_sales GROUP BY channel_name
    UNION ALL (
        SELECT 'channel_category', channel_name || '|' || category, ['net_sales'], [sum(net_sales)]
        FROM selected_sales GROUP BY channel_name, category
        ORDER BY sum(net_sales) DESC, channel_name, category LIMIT 15
    )
)
SELECT * REPLACE (coalesce(value, 0) AS value)
FROM (SELECT panel, label, unnest(measures) AS measure, unnest(figures) AS value FROM panels)
