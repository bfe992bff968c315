SELECT region, sum_cents(net_sales) AS total_net_sales, sum_cents(gross_profit) AS gross_profit,
       mean_percent(gross_margin_pct) AS avg_margin_pct
FROM flat_sales GROUP BY ALL ORDER BY 2 DESC, 1
