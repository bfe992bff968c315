SELECT * EXCLUDE (extract_date, error_reason, valid_in_extract) REPLACE (
           ordered_qty::DOUBLE AS ordered_qty, received_qty::DOUBLE AS received_qty,
           purchase_amount::DOUBLE AS purchase_amount),
       if(error_reason = '', 1, 0) AS is_valid, error_reason
FROM purchase_rows
