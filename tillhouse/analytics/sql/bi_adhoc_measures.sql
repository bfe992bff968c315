-- The default request. Category does not reach orders and deliveries, and channel does not reach stock.
SELECT *
FROM (
    SELECT year, channel_name, category, sum(net_sales)::DOUBLE AS net_sales,
           sum(gross_profit)::DOUBLE / nullif(sum(net_sales), 0) AS gross_margin
    FROM flat_sales GROUP BY year, channel_name, category
)
FULL JOIN (
    SELECT * FROM (SELECT year, channel_name, count(*) AS online_orders FROM flat_orders GROUP BY ALL)
    LEFT JOIN (SELECT year, channel_name, avg(on_time_flag) AS on_time_rate FROM flat_deliveries GROUP BY ALL)
        USING (year, channel_name)
    CROSS JOIN (SELECT DISTINCT category FROM product_members)
) USING (year, channel_name, category)
FULL JOIN (
    SELECT * FROM (SELECT year, category, sum(stock_loss)::DOUBLE AS total_stock_loss FROM flat_stock GROUP BY ALL)
    CROSS JOIN (SELECT DISTINCT channel_name FROM channel_members)
) USING (year, channel_name, category)
