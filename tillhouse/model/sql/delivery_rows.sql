WITH cleaned AS (
    SELECT source_row_id, extract_date, read_id(delivery_id) AS delivery_id,
           read_id(online_order_id) AS online_order_id,
           coalesce(read_text(delivery_partner), 'Unknown') AS delivery_partner,
           read_date(promised_delivery_date) AS promised_delivery_date,
           read_date(actual_delivery_date) AS actual_delivery_date,
           coalesce(regexp_replace(lower(read_text(delivery_status)), '^delivred$', 'delivered'), 'unknown')
               AS delivery_status,
           read_integer(delivery_time_minutes) AS delivery_time_minutes,
           read_flag(order_accuracy_flag) AS order_accuracy_flag
    FROM raw_delivery_logs
), checked AS (
    SELECT *, concat_ws(' ',
        if(delivery_id IS NULL, 'missing delivery_id;', NULL),
        if(online_order_id IS NULL, 'missing online_order_id;', NULL),
        if(promised_delivery_date IS NULL, 'invalid promised_delivery_date;', NULL),
        if(actual_delivery_date IS NULL, 'invalid actual_delivery_date;', NULL),
        if(is_bad(delivery_time_minutes), 'invalid delivery_time_minutes;', NULL)) AS faults
    FROM cleaned
)
SELECT * EXCLUDE (faults),
       if(faults = '' AND source_row_id > min(source_row_id) OVER (PARTITION BY delivery_id, faults),
          'duplicate delivery_id;', faults) AS error_reason,
       faults = '' AND source_row_id = min(source_row_id) OVER (PARTITION BY delivery_id, faults, extract_date)
           AS valid_in_extract
FROM checked
