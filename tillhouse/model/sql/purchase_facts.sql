SELECT purchase_order_id, purchase_order_date AS full_date, day_key(purchase_order_date) AS purchase_order_date_key,
       if(supplier_id IN (SELECT supplier_id FROM supplier_members), supplier_id, 'UNKNOWN') AS supplier_id,
       distribution_center_id,
       if(product_id IN (SELECT product_id FROM product_members), product_id, 'UNKNOWN') AS product_id,
       ordered_qty, received_qty, to_rate(received_qty, ordered_qty) AS fill_rate, purchase_amount,
       day_key(expected_receipt_date) AS expected_receipt_date_key,
       day_key(actual_receipt_date) AS actual_receipt_date_key,
       if(days_late > 0, 1, 0) AS late_delivery_flag, if(days_late < 0, 0, days_late)::INTEGER AS receipt_delay_days,
       po_status
FROM (SELECT *, actual_receipt_date - expected_receipt_date AS days_late FROM purchase_rows WHERE error_reason = '')
