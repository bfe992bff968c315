SELECT online_order_id, full_date, year, quarter, quarter_name, month, month_name, year_month, week_number, is_weekend,
       customer_id, gender, age_group, membership_type, fulfilment_center_id, fulfilment_center_name, fulfilment_city,
       fulfilment_state, channel_name, channel_group, item_count, COLUMNS('value|fee')::DOUBLE, order_status,
       fulfilled_flag
FROM flat_orders
