SELECT source_table, source_row_id, source_id, if(error_reason = '', 1, 0) AS is_valid, error_reason
FROM master_verdicts
