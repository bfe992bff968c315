-- Every cell of every source column, with the column's kind.
WITH cells AS (
    SELECT 'raw_stores' AS source_table, * FROM raw_stores
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (source_row_id, extract_date))))
    UNION ALL SELECT 'raw_products', * FROM raw_products
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (source_row_id, extract_date))))
    UNION ALL SELECT 'raw_customers', * FROM raw_customers
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (source_row_id, extract_date))))
    UNION ALL SELECT 'raw_promotions', * FROM raw_promotions
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (source_row_id, extract_date))))
    UNION ALL SELECT 'raw_channels', * FROM raw_channels
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (source_row_id, extract_date))))
    UNION ALL SELECT 'raw_suppliers', * FROM raw_suppliers
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (source_row_id, extract_date))))
    UNION ALL SELECT 'raw_fulfilment_centers', * FROM raw_fulfilment_centers
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (source_row_id, extract_date))))
    UNION ALL SELECT 'raw_sales_transactions', * FROM raw_sales_transactions
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (source_row_id, extract_date))))
    UNION ALL SELECT 'raw_online_orders', * FROM raw_online_orders
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (source_row_id, extract_date))))
    UNION ALL SELECT 'raw_inventory_movements', * FROM raw_inventory_movements
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (source_row_id, extract_date))))
    UNION ALL SELECT 'raw_delivery_logs', * FROM raw_delivery_logs
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (source_row_id, extract_date))))
    UNION ALL SELECT 'raw_purchase_orders', * FROM raw_purchase_orders
    UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (source_row_id, extract_date))))
)
SELECT source_table, column_name, raw_text,
       CASE WHEN regexp_matches(column_name, '_id$|^state$|currency') THEN 'ID'
            WHEN regexp_matches(column_name, '_date$') THEN 'DATE'
            WHEN regexp_matches(column_name, '^is_|_flag$') THEN 'FLAG'
            WHEN regexp_matches(column_name, '_(count|year|days|day|minutes)$') THEN 'INT'
            WHEN regexp_matches(column_name, 'stock|quantity|_(price|cost|sqm|rate|sale|amount|value|fee|qty)$')
                THEN 'NUM'
            ELSE 'TEXT' END AS kind
FROM cells
