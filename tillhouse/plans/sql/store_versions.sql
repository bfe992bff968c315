WITH changes AS (
    SELECT *, day_key(extract_date) AS start_key FROM store_rows
    WHERE is_first_in_extract AND id != 'UNKNOWN'
    QUALIFY (store_name, store_type, city, state, region, store_area_sqm, staff_count) IS DISTINCT FROM
        lag((store_name, store_type, city, state, region, store_area_sqm, staff_count))
        OVER (PARTITION BY id ORDER BY extract_date)
)
SELECT id AS store_id, store_name, store_type, city, state, region, store_area_sqm, staff_count, open_date_key,
       start_key AS effective_start_date_key,
       lead(start_key) OVER (PARTITION BY id ORDER BY start_key) AS effective_end_date_key,
       if(effective_end_date_key IS NULL, 1, 0) AS is_current
FROM changes
UNION ALL SELECT *, 0, NULL, 1 FROM store_members WHERE store_id = 'UNKNOWN'
