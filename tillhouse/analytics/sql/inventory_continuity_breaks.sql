SELECT c.inventory_record_id, c.store_id, c.product_id, c.full_date AS snapshot_date,
       c.opening_stock::DOUBLE AS opening_stock, p.inventory_record_id AS previous_record_id,
       p.closing_stock::DOUBLE AS previous_closing_stock, (c.full_date - p.full_date)::INTEGER AS gap_days,
       (c.opening_stock - p.closing_stock)::DOUBLE AS unexplained_change
FROM shelf_counts AS c
JOIN shelf_counts AS p ON p.store_id = c.store_id AND p.product_id = c.product_id AND p.turn = c.turn - 1
WHERE c.opening_stock != p.closing_stock
