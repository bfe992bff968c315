SELECT delivery_id, online_order_id, day_key(promised_delivery_date) AS promised_date_key,
       day_key(actual_delivery_date) AS actual_date_key, delivery_partner, delivery_status, delivery_time_minutes,
       1440 * days_late AS delay_minutes, (24 * days_late)::DOUBLE AS delay_hours,
       if(days_late = 0, 1, 0) AS on_time_flag, coalesce(order_accuracy_flag, 0) AS order_accuracy_flag
FROM (SELECT *, greatest(actual_delivery_date - promised_delivery_date, 0) AS days_late FROM delivery_rows)
WHERE error_reason = '' AND online_order_id IN (SELECT online_order_id FROM order_rows WHERE error_reason = '')
