WITH activity AS (
    SELECT customer_id, full_date, if(channel_type = 'Store / Offline', 'store', 'digital') AS sort, net_sales AS amount
    FROM flat_sales
    UNION ALL SELECT customer_id, full_date, 'order', total_order_value FROM order_facts
    UNION ALL SELECT customer_id, NULL, 'late', 0 FROM flat_deliveries WHERE on_time_flag = 0
)
SELECT customer_id, membership_type, count(*) FILTER (sort IN ('store', 'digital')) AS transactions,
       sum(if(sort = 'store', amount, 0))::DOUBLE AS store_net_sales,
       sum(if(sort = 'digital', amount, 0))::DOUBLE AS digital_net_sales,
       count(*) FILTER (sort = 'order') AS online_orders,
       sum(if(sort = 'order', amount, 0))::DOUBLE AS online_order_value,
       count(*) FILTER (sort = 'late') AS late_deliveries,
       min(full_date) AS first_activity_date, max(full_date) AS last_activity_date,
       CASE WHEN count(sort) = 0 THEN 'inactive' WHEN bool_and(sort = 'store') THEN 'store'
            WHEN bool_and(sort != 'store') THEN 'digital' ELSE 'omnichannel' END AS shopper_type
FROM customer_members LEFT JOIN activity USING (customer_id)
WHERE customer_id != 'UNKNOWN' GROUP BY customer_id, membership_type
