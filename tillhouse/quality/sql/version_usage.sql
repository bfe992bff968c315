WITH versions AS (
    SELECT 'dim_store' AS dimension_name, 'raw_stores' AS source_table, store_id AS member_id,
           effective_start_date_key AS start_key, is_current
    FROM store_versions
    UNION ALL SELECT 'dim_product', 'raw_products', product_id, effective_start_date_key, is_current
    FROM product_versions
    UNION ALL SELECT 'dim_customer', 'raw_customers', customer_id, effective_start_date_key, is_current
    FROM customer_versions
    UNION ALL SELECT 'dim_supplier', 'raw_suppliers', supplier_id, effective_start_date_key, is_current
    FROM supplier_versions
), links AS (
    SELECT source_table, if(is_found, source_id, 'UNKNOWN') AS member_id, day_key(extract_date) AS start_key
    FROM batch_references WHERE is_loaded
), uses AS (
    SELECT source_table, member_id, versions.start_key, count(*) AS fact_rows
    FROM links ASOF JOIN versions USING (source_table, member_id, start_key) GROUP BY ALL
)
SELECT dimension_name, member_id,
       (row_number() OVER (PARTITION BY dimension_name, member_id ORDER BY start_key))::INTEGER AS version_number,
       try_strptime(start_key::VARCHAR, '%Y%m%d')::DATE AS extract_date, is_current, coalesce(fact_rows, 0) AS fact_rows
FROM versions LEFT JOIN uses USING (source_table, member_id, start_key)
