WITH changes AS (
    SELECT *, day_key(extract_date) AS start_key FROM supplier_rows
    WHERE is_first_in_extract AND faults = '' AND id != 'UNKNOWN'
    QUALIFY (supplier_name, supplier_type, city, state, lead_time_days) IS DISTINCT FROM
        lag((supplier_name, supplier_type, city, state, lead_time_days)) OVER (PARTITION BY id ORDER BY extract_date)
)
SELECT id AS supplier_id, supplier_name, supplier_type, city, state, lead_time_days,
       start_key AS effective_start_date_key,
       lead(start_key) OVER (PARTITION BY id ORDER BY start_key) AS effective_end_date_key,
       if(effective_end_date_key IS NULL, 1, 0) AS is_current
FROM changes
UNION ALL SELECT *, 0, NULL, 1 FROM supplier_members WHERE supplier_id = 'UNKNOWN'
