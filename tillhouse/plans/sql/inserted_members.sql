-- The insert-only dimensions loaded extract by extract, without their surrogate keys.
SELECT dimension_name, id AS member_id, member_name, extract_date, source_row_id
FROM (
    SELECT 'dim_promotion' AS dimension_name, promotion_name AS member_name, * FROM promotion_rows WHERE id != 'NONE'
    UNION ALL BY NAME
    SELECT 'dim_channel' AS dimension_name, channel_name AS member_name, * FROM channel_rows WHERE id != 'UNKNOWN'
    UNION ALL BY NAME
    SELECT 'dim_fulfilment_center' AS dimension_name, fulfilment_center_name AS member_name, *
    FROM fulfilment_center_rows WHERE id != 'UNKNOWN'
)
WHERE is_first_in_extract AND faults = ''
QUALIFY extract_date = min(extract_date) OVER (PARTITION BY dimension_name, id)
UNION ALL VALUES
    ('dim_promotion', 'NONE', 'No Promotion', NULL, NULL),
    ('dim_channel', 'UNKNOWN', 'Unknown', NULL, NULL),
    ('dim_fulfilment_center', 'UNKNOWN', 'Unknown Fulfilment Center', NULL, NULL)
