WITH changes AS (
    SELECT *, day_key(extract_date) AS start_key FROM product_rows
    WHERE is_first_in_extract AND faults = '' AND id != 'UNKNOWN'
    QUALIFY (product_name, brand, category, subcategory, unit_price, unit_cost, is_active) IS DISTINCT FROM
        lag((product_name, brand, category, subcategory, unit_price, unit_cost, is_active))
        OVER (PARTITION BY id ORDER BY extract_date)
)
SELECT id AS product_id, product_name, brand, category, subcategory, unit_price, unit_cost, is_active,
       start_key AS effective_start_date_key,
       lead(start_key) OVER (PARTITION BY id ORDER BY start_key) AS effective_end_date_key,
       if(effective_end_date_key IS NULL, 1, 0) AS is_current
FROM changes
UNION ALL SELECT * EXCLUDE (standard_margin_pct), 0, NULL, 1 FROM product_members WHERE product_id = 'UNKNOWN'
