-- The code of each issue that a load extract by extract logs.
WITH judged AS (
    SELECT *, regexp_replace(error_reason, 'duplicate \w+;', '') AS faults,
           source_table NOT IN ('raw_inventory_movements', 'raw_delivery_logs', 'raw_purchase_orders')
               AND source_row_id > min(source_row_id) OVER (PARTITION BY source_table, source_id, extract_date)
               AS follows_its_id
    FROM staging_verdicts
)
SELECT extract_date,
       CASE WHEN contains(faults, 'missing') THEN 'MISSING_REQUIRED_KEY'
            WHEN follows_its_id OR faults = '' THEN 'DUPLICATE_BUSINESS_KEY'
            WHEN contains(faults, 'date') THEN 'INVALID_DATE'
            WHEN contains(faults, 'invalid') THEN 'INVALID_MEASURE' ELSE 'STAGING_REJECT' END AS issue_code
FROM judged WHERE NOT valid_in_extract
UNION ALL SELECT extract_date, 'LOOKUP_NOT_FOUND' FROM batch_references WHERE NOT is_found
GROUP BY fact_table, source_row_id, extract_date
