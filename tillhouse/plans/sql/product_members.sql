SELECT id AS product_id, product_name, brand, category, subcategory, unit_price, unit_cost, is_active,
       standard_margin_pct
FROM product_rows WHERE is_first AND faults = '' AND id != 'UNKNOWN'
UNION ALL SELECT 'UNKNOWN', 'Unknown Product', 'Unknown', 'Unknown', 'Unknown', 0, 0, 0, NULL
