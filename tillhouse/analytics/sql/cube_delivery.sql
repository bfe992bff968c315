SELECT delivery_id, online_order_id, promised.full_date AS promised_delivery_date, c.full_date AS actual_delivery_date,
       c.year, c.quarter, c.quarter_name, c.month, c.month_name, c.year_month, delivery_partner, delivery_status,
       delivery_time_minutes, delay_minutes, delay_hours, on_time_flag, order_accuracy_flag, channel_name,
       fulfilment_center_name, fulfilment_state
FROM flat_deliveries
JOIN calendar_days AS c ON c.date_key = actual_date_key
JOIN calendar_days AS promised ON promised.date_key = promised_date_key
