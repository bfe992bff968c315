WITH cleaned AS (
    SELECT source_row_id, extract_date, read_id(purchase_order_id) AS purchase_order_id,
           read_date(purchase_order_date) AS purchase_order_date, read_id(supplier_id) AS supplier_id,
           read_id(distribution_center_id) AS distribution_center_id, read_id(product_id) AS product_id,
           read_number(ordered_qty) AS ordered_qty, read_number(received_qty) AS received_qty,
           read_number(purchase_amount) AS purchase_amount, read_date(expected_receipt_date) AS expected_receipt_date,
           read_date(actual_receipt_date) AS actual_receipt_date,
           coalesce(regexp_replace(lower(read_text(po_status)), '^recieved$', 'received'), 'unknown') AS po_status
    FROM raw_purchase_orders
), checked AS (
    SELECT *, concat_ws(' ',
        if(purchase_order_id IS NULL, 'missing purchase_order_id;', NULL),
        if(purchase_order_date IS NULL, 'invalid purchase_order_date;', NULL),
        if(is_bad(ordered_qty), 'invalid ordered_qty;', NULL),
        if(is_bad(received_qty), 'invalid received_qty;', NULL),
        if(is_bad(purchase_amount), 'invalid purchase_amount;', NULL)) AS faults
    FROM cleaned
)
SELECT * EXCLUDE (faults),
       if(faults = '' AND source_row_id > min(source_row_id) OVER (PARTITION BY purchase_order_id, faults),
          'duplicate purchase_order_id;', faults) AS error_reason,
       faults = '' AND source_row_id = min(source_row_id) OVER (PARTITION BY purchase_order_id, faults, extract_date)
           AS valid_in_extract
FROM checked
