SELECT source_row_id, inventory_record_id, snapshot_date, store_id, product_id, COLUMNS('stock')::DOUBLE,
       if(error_reason = '', 1, 0) AS is_valid, error_reason
FROM stock_rows
