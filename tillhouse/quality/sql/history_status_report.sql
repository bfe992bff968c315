SELECT dimension_name, count(*) FILTER (is_current = 1) AS current_rows,
       count(*) FILTER (is_current = 0) AS historical_rows
FROM (
    SELECT 'dim_store' AS dimension_name, is_current FROM store_versions
    UNION ALL SELECT 'dim_product', is_current FROM product_versions
    UNION ALL SELECT 'dim_customer', is_current FROM customer_versions
    UNION ALL SELECT 'dim_supplier', is_current FROM supplier_versions
)
GROUP BY dimension_name
