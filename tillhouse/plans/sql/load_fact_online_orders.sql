SELECT online_order_id, order_date_key, customer_id, fulfilment_center_id, channel_id, item_count,
       COLUMNS('value|fee')::DOUBLE, order_status, fulfilled_flag
FROM order_facts
