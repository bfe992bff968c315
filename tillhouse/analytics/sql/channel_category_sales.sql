SELECT channel_name, channel_group, category, count(DISTINCT transaction_id) AS transactions,
       sum(quantity_sold)::DOUBLE AS quantity_sold, sum_cents(net_sales) AS net_sales,
       sum_cents(gross_profit) AS gross_profit
FROM flat_sales GROUP BY ALL ORDER BY 1, 6 DESC, 2, 3
