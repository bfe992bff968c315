SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY full_date, inventory_record_id) AS turn
FROM stock_facts WHERE store_id != 'UNKNOWN' AND product_id != 'UNKNOWN'
