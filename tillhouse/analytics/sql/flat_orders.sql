SELECT *
FROM order_facts
JOIN calendar_days USING (full_date)
JOIN customer_members USING (customer_id)
JOIN (SELECT * RENAME (city AS fulfilment_city, state AS fulfilment_state) FROM fulfilment_center_members)
    USING (fulfilment_center_id)
JOIN channel_members USING (channel_id)
