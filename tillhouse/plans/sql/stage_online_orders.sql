SELECT * EXCLUDE (extract_date, error_reason, valid_in_extract)
           REPLACE (order_value::DOUBLE AS order_value, delivery_fee::DOUBLE AS delivery_fee),
       if(error_reason = '', 1, 0) AS is_valid, error_reason
FROM order_rows
