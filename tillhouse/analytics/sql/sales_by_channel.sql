SELECT channel_name, channel_group, count(DISTINCT transaction_id) AS transactions, sum_cents(net_sales) AS net_sales,
       sum_cents(gross_profit) AS gross_profit, sum_cents(discount_amount) AS discount_amount
FROM flat_sales GROUP BY ALL ORDER BY 4 DESC, 1, 2
