SELECT source_row_id, extract_date, read_id(channel_id) AS id,
       source_row_id = min(source_row_id) OVER (PARTITION BY id) AS is_first,
       source_row_id = min(source_row_id) OVER (PARTITION BY id, extract_date) AS is_first_in_extract,
       '' AS faults,
       coalesce(standard_value, read_text(channel_name), 'Unknown') AS channel_name,
       coalesce(read_text(channel_group), 'Unknown') AS channel_group,
       read_text(description) AS description
FROM raw_channels
LEFT JOIN standard_spellings ON map_group = 'channel_name' AND spelling = lower(read_text(channel_name))
