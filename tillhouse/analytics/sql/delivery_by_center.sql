SELECT fulfilment_center_name, fulfilment_city AS city, fulfilment_state AS state, count(*) AS deliveries,
       mean_percent(on_time_flag) AS on_time_delivery_pct, mean_cents(delay_hours::BIGINT) AS avg_delay_hours,
       mean_percent(order_accuracy_flag) AS order_accuracy_pct
FROM flat_deliveries GROUP BY ALL ORDER BY 5 DESC, 6, 1, 2, 3
