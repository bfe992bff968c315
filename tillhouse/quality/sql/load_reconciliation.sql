-- For a sound load extract by extract, which leaves no row unexplained.
WITH raw_rows AS (
    SELECT 'fact_sales' AS fact_table, transaction_id AS source_id, extract_date, source_row_id, valid_in_extract,
           gross_sale AS amount
    FROM sale_rows
    UNION ALL SELECT 'fact_online_orders', online_order_id, extract_date, source_row_id, valid_in_extract, order_value
    FROM order_rows
    UNION ALL SELECT 'fact_inventory_daily', inventory_record_id, extract_date, source_row_id, valid_in_extract,
        closing_stock
    FROM stock_rows
    UNION ALL SELECT 'fact_delivery_performance', delivery_id, extract_date, source_row_id, valid_in_extract,
        delivery_time_minutes
    FROM delivery_rows
    UNION ALL SELECT 'fact_procurement', purchase_order_id, extract_date, source_row_id, valid_in_extract,
        purchase_amount
    FROM purchase_rows
)
SELECT fact_table, r.extract_date,
       CASE WHEN NOT valid_in_extract THEN 'rejected' WHEN s.source_row_id = r.source_row_id THEN 'loaded'
            WHEN s.extract_date < r.extract_date THEN 'already_loaded' ELSE 'no_order' END AS outcome,
       count(*) AS row_count, count(*) FILTER (s.source_row_id IS NULL) AS never_loaded_rows,
       coalesce(sum(amount), 0)::DOUBLE AS amount
FROM raw_rows AS r LEFT JOIN incremental_fact_append AS s USING (fact_table, source_id)
GROUP BY ALL
