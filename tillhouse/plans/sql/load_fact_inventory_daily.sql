SELECT inventory_record_id, snapshot_date_key, store_id, product_id, COLUMNS('stock|shrinkage')::DOUBLE
FROM stock_facts
