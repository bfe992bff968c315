SELECT year, month, month_name, year_month, sum_cents(net_sales) AS net_sales, sum_cents(gross_profit) AS gross_profit,
       to_percent(sum(gross_profit), sum(net_sales)) AS gross_margin_pct, count(DISTINCT transaction_id) AS transactions
FROM flat_sales GROUP BY ALL ORDER BY 1, 2
