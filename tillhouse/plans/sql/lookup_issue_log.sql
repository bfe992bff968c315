SELECT source_table, source_id, 'lookup' AS layer_name, 'LOOKUP_NOT_FOUND' AS issue_code,
       if(source_table = 'trf_delivery', 'online_order_id not found in loaded online order fact',
          string_agg(column_name || ' not found;', ' ' ORDER BY place)) AS issue_message,
       'WARNING' AS severity
FROM row_references
WHERE error_reason = '' AND NOT is_found AND NOT (column_name = 'promotion_id' AND id IS NULL)
GROUP BY source_table, source_id
