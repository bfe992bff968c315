SELECT id AS customer_id, gender, birth_year, age_group, membership_type, city, email, join_date_key
FROM customer_rows WHERE is_first AND faults = '' AND id != 'UNKNOWN'
UNION ALL SELECT 'UNKNOWN', 'Unknown', NULL, 'Unknown', 'Unknown', 'Unknown', 'Unknown', 0
