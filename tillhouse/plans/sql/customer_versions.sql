-- The customer dimension loaded extract by extract, without its surrogate keys.
WITH changes AS (
    SELECT *, day_key(extract_date) AS start_key FROM customer_rows
    WHERE is_first_in_extract AND faults = '' AND id != 'UNKNOWN'
    QUALIFY (gender, birth_year, age_group, membership_type, city, email) IS DISTINCT FROM
        lag((gender, birth_year, age_group, membership_type, city, email)) OVER (PARTITION BY id ORDER BY extract_date)
)
SELECT id AS customer_id, gender, birth_year, age_group, membership_type, city, email, join_date_key,
       start_key AS effective_start_date_key,
       lead(start_key) OVER (PARTITION BY id ORDER BY start_key) AS effective_end_date_key,
       if(effective_end_date_key IS NULL, 1, 0) AS is_current
FROM changes
UNION ALL SELECT *, 0, NULL, 1 FROM customer_members WHERE customer_id = 'UNKNOWN'
