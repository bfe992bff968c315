WITH RECURSIVE book AS (
    SELECT store_id, product_id, 0::BIGINT AS turn, opening_stock::DECIMAL(34, 10) AS balance
    FROM shelf_counts WHERE turn = 1
    UNION ALL
    SELECT c.store_id, c.product_id, c.turn, greatest(balance + stock_in - stock_out - stock_loss, 0)
    FROM book AS b
    JOIN shelf_counts AS c ON c.store_id = b.store_id AND c.product_id = b.product_id AND c.turn = b.turn + 1
)
SELECT inventory_record_id, store_id, product_id, full_date AS snapshot_date, closing_stock::DOUBLE AS closing_stock,
       balance::DOUBLE AS book_stock, (closing_stock - balance)::DOUBLE AS drift
FROM shelf_counts JOIN book USING (store_id, product_id, turn)
