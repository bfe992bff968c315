SELECT delivery_status, count(*) AS deliveries, mean_cents(delay_hours::BIGINT) AS avg_delay_hours,
       mean_percent(on_time_flag) AS on_time_percentage
FROM load_fact_delivery_performance GROUP BY ALL
