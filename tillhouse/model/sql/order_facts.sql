SELECT online_order_id, order_date AS full_date, day_key(order_date) AS order_date_key,
       if(customer_id IN (SELECT customer_id FROM customer_members), customer_id, 'UNKNOWN') AS customer_id,
       if(fulfilment_center_id IN (SELECT fulfilment_center_id FROM fulfilment_center_members),
          fulfilment_center_id, 'UNKNOWN') AS fulfilment_center_id,
       if(channel_id IN (SELECT channel_id FROM channel_members), channel_id, 'UNKNOWN') AS channel_id,
       item_count, order_value, delivery_fee, order_value + delivery_fee AS total_order_value, order_status,
       coalesce(fulfilled_flag, 0) AS fulfilled_flag
FROM order_rows WHERE error_reason = ''
