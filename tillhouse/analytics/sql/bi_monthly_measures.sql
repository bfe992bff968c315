SELECT *
FROM (
    SELECT year_month, sum(net_sales)::DOUBLE AS net_sales, sum(gross_profit)::DOUBLE AS gross_profit,
           sum(gross_profit)::DOUBLE / nullif(sum(net_sales), 0) AS gross_margin, count(*) AS sales_transactions,
           sum(net_sales)::DOUBLE / count(*) AS avg_transaction_value
    FROM flat_sales GROUP BY year_month
)
FULL JOIN (
    SELECT year_month, sum(total_order_value)::DOUBLE AS total_online_order_value, count(*) AS online_orders,
           count(*) FILTER (fulfilled_flag = 1) AS fulfilled_orders, avg(fulfilled_flag) AS fulfilment_rate
    FROM flat_orders GROUP BY year_month
) USING (year_month)
FULL JOIN (
    SELECT year_month, count(*) FILTER (on_time_flag = 1) AS on_time_deliveries, avg(on_time_flag) AS on_time_rate,
           avg(delay_hours) AS avg_delay_hours
    FROM flat_deliveries GROUP BY year_month
) USING (year_month)
FULL JOIN (
    SELECT year_month, sum(closing_stock)::DOUBLE AS closing_stock, sum(stock_loss)::DOUBLE AS total_stock_loss,
           sum(shrinkage_rate)::DOUBLE / count(*) AS avg_shrinkage_rate
    FROM flat_stock GROUP BY year_month
) USING (year_month)
