WITH selected AS (
    SELECT * FROM flat_orders
    WHERE year = 2025 AND channel_name IN ('eCommerce', 'Mobile App', 'Home Delivery')
      AND membership_type IN ('Silver', 'Gold', 'Platinum')
)
SELECT * REPLACE (coalesce(deliveries, 0) AS deliveries)
FROM (
    SELECT fulfilment_center_name, count(*) AS online_orders,
           sum(total_order_value)::DOUBLE AS total_online_order_value,
           avg(fulfilled_flag) AS fulfilment_rate
    FROM selected GROUP BY ALL
)
LEFT JOIN (
    SELECT fulfilment_center_name, count(*) AS deliveries, avg(on_time_flag) AS on_time_rate,
           avg(delay_hours) AS avg_delay_hours
    FROM selected JOIN load_fact_delivery_performance USING (online_order_id) GROUP BY ALL
) USING (fulfilment_center_name)
