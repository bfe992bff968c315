SELECT * EXCLUDE (extract_date, error_reason, valid_in_extract), if(error_reason = '', 1, 0) AS is_valid, error_reason
FROM delivery_rows
