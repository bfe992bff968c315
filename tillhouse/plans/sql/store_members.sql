-- The store dimension of a rebuild, without its surrogate keys, whose order is free.
SELECT id AS store_id, store_name, store_type, city, state, region, store_area_sqm, staff_count, open_date_key
FROM store_rows WHERE is_first AND id != 'UNKNOWN'
UNION ALL SELECT 'UNKNOWN', 'Unknown Store', 'Unknown', 'Unknown', 'Unknown', 'Unknown', 0, 0, 0
