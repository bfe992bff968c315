SELECT delivery_partner, count(*) AS deliveries, mean_percent(on_time_flag) AS on_time_delivery_pct,
       mean_cents(delay_minutes) AS avg_delay_minutes, mean_cents(delay_hours::BIGINT) AS avg_delay_hours,
       mean_percent(order_accuracy_flag) AS order_accuracy_pct
FROM load_fact_delivery_performance GROUP BY ALL ORDER BY 3 DESC, 4, 1
