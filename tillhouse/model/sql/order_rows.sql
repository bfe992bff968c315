WITH cleaned AS (
    SELECT source_row_id, extract_date, read_id(online_order_id) AS online_order_id,
           read_date(order_date) AS order_date, read_id(customer_id) AS customer_id,
           read_id(fulfilment_center_id) AS fulfilment_center_id, read_id(channel_id) AS channel_id,
           read_integer(item_count) AS item_count, read_number(order_value) AS order_value,
           read_number(delivery_fee) AS delivery_fee,
           coalesce(regexp_replace(lower(read_text(order_status)), '^recieved$', 'received'), 'unknown')
               AS order_status,
           read_flag(fulfilled_flag) AS fulfilled_flag
    FROM raw_online_orders
), checked AS (
    SELECT *, nullif(concat_ws(' ',
        if(order_date IS NULL, 'invalid order_date;', NULL),
        if(is_bad(item_count), 'invalid item_count;', NULL),
        if(is_bad(order_value), 'invalid order_value;', NULL),
        if(is_bad(delivery_fee), 'invalid delivery_fee;', NULL)), '') AS faults
    FROM cleaned
)
SELECT * EXCLUDE (faults),
       concat_ws(' ',
           if(online_order_id IS NULL, 'missing online_order_id;', NULL),
           if(source_row_id > min(source_row_id) OVER (PARTITION BY online_order_id), 'duplicate online_order_id;',
               NULL),
           faults) AS error_reason,
       online_order_id IS NOT NULL AND faults IS NULL
           AND source_row_id = min(source_row_id) OVER (PARTITION BY online_order_id, extract_date) AS valid_in_extract
FROM checked
