SELECT id AS channel_id, channel_name, channel_group, description
FROM channel_rows WHERE is_first AND id != 'UNKNOWN'
UNION ALL SELECT 'UNKNOWN', 'Unknown', 'Unknown', 'Unknown channel'
