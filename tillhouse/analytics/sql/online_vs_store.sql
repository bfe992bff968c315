SELECT channel_type, transactions, round(net, 2)::DOUBLE AS net_sales, gross_profit,
       to_percent(net, total) AS sales_contribution_pct
FROM (
    SELECT channel_type, count(DISTINCT transaction_id) AS transactions, sum(net_sales) AS net,
           sum(sum(net_sales)) OVER () AS total, sum_cents(gross_profit) AS gross_profit
    FROM flat_sales GROUP BY channel_type
)
ORDER BY 3 DESC, 1
