SELECT id AS fulfilment_center_id, fulfilment_center_name, city, state, capacity_orders_per_day
FROM fulfilment_center_rows WHERE is_first AND faults = '' AND id != 'UNKNOWN'
UNION ALL SELECT 'UNKNOWN', 'Unknown Fulfilment Center', 'Unknown', 'Unknown', 0
