WITH loaded AS (
    SELECT *, day_key(extract_date) AS load_key FROM sale_rows
    WHERE source_row_id IN (SELECT source_row_id FROM incremental_fact_append WHERE fact_table = 'fact_sales')
)
SELECT transaction_id, extract_date,
       coalesce(s.store_id, 'UNKNOWN') AS store_id, coalesce(s.effective_start_date_key, 0) AS store_version,
       coalesce(region, 'Unknown') AS region,
       coalesce(p.product_id, 'UNKNOWN') AS product_id, coalesce(p.effective_start_date_key, 0) AS product_version,
       coalesce(category, 'Unknown') AS category,
       coalesce(c.customer_id, 'UNKNOWN') AS customer_id, coalesce(c.effective_start_date_key, 0) AS customer_version,
       coalesce(membership_type, 'Unknown') AS membership_type,
       (gross_sale - discount_amount)::DOUBLE AS net_sales
FROM loaded AS f
ASOF LEFT JOIN store_versions AS s ON s.store_id = f.store_id AND f.load_key >= s.effective_start_date_key
ASOF LEFT JOIN product_versions AS p ON p.product_id = f.product_id AND f.load_key >= p.effective_start_date_key
ASOF LEFT JOIN customer_versions AS c ON c.customer_id = f.customer_id AND f.load_key >= c.effective_start_date_key
