SELECT id AS supplier_id, supplier_name, supplier_type, city, state, lead_time_days
FROM supplier_rows WHERE is_first AND faults = '' AND id != 'UNKNOWN'
UNION ALL SELECT 'UNKNOWN', 'Unknown Supplier', 'Unknown', 'Unknown', 'Unknown', 0
