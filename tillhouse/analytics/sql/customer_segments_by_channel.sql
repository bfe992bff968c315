SELECT channel_name, membership_type, age_group, count(DISTINCT customer_id) AS customers,
       count(DISTINCT transaction_id) AS transactions, sum_cents(net_sales) AS net_sales,
       mean_cents(net_sales) AS avg_transaction_value
FROM flat_sales GROUP BY ALL ORDER BY 1, 6 DESC, 2, 3
