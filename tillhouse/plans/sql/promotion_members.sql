SELECT id AS promotion_id, promotion_name, promotion_type, discount_rate, start_date_key, end_date_key
FROM promotion_rows WHERE is_first AND faults = '' AND id != 'NONE'
UNION ALL SELECT 'NONE', 'No Promotion', 'None', 0, 0, 0
