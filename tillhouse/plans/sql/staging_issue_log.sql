SELECT source_table, source_row_id, source_id, 'staging' AS layer_name,
       coalesce(
           if(contains(error_reason, 'missing'), 'MISSING_REQUIRED_KEY', NULL),
           if(contains(error_reason, 'duplicate'), 'DUPLICATE_BUSINESS_KEY', NULL),
           if(contains(error_reason, 'date'), 'INVALID_DATE', NULL),
           if(contains(error_reason, 'invalid'), 'INVALID_MEASURE', 'STAGING_REJECT')) AS issue_code,
       error_reason AS issue_message, 'ERROR' AS severity
FROM staging_verdicts WHERE error_reason != ''
