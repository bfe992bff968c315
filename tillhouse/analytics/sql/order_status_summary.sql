SELECT order_status, count(*) AS orders, sum_cents(total_order_value) AS total_order_value,
       mean_cents(total_order_value) AS avg_order_value, mean_percent(fulfilled_flag) AS fulfilment_rate_pct
FROM order_facts GROUP BY ALL ORDER BY 3 DESC, 1
