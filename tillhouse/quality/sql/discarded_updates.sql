WITH cells AS (
    SELECT 'raw_sales_transactions' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sale_rows) AS t (row_id, extract_date, id)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, extract_date, id, error_reason, valid_in_extract))))
    UNION ALL SELECT 'raw_online_orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_rows) AS t (row_id, extract_date, id)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, extract_date, id, error_reason, valid_in_extract))))
    UNION ALL SELECT 'raw_inventory_movements', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stock_rows) AS t (row_id, extract_date, id)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, extract_date, id, error_reason, valid_in_extract))))
    UNION ALL SELECT 'raw_delivery_logs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM delivery_rows) AS t (row_id, extract_date, id)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, extract_date, id, error_reason, valid_in_extract))))
    UNION ALL SELECT 'raw_purchase_orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM purchase_rows) AS t (row_id, extract_date, id)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, extract_date, id, error_reason, valid_in_extract))))
)
SELECT c.source_table, c.column_name, count(kept.id) AS resent_rows,
       count(kept.id) FILTER (c.cell IS DISTINCT FROM kept.cell) AS changed_rows
FROM cells AS c
LEFT JOIN (SELECT * FROM cells WHERE error_reason = '') AS kept
    ON kept.source_table = c.source_table AND kept.column_name = c.column_name
   AND kept.id = if(regexp_full_match(c.error_reason, 'duplicate \w+;'), c.id, NULL)
GROUP BY c.source_table, c.column_name
