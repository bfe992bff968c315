SELECT source_row_id, extract_date, read_id(fulfilment_center_id) AS id,
       source_row_id = min(source_row_id) OVER (PARTITION BY id) AS is_first,
       source_row_id = min(source_row_id) OVER (PARTITION BY id, extract_date) AS is_first_in_extract,
       if(is_bad(read_integer(capacity_orders_per_day)), 'invalid capacity;', '') AS faults,
       coalesce(read_text(fulfilment_center_name), 'Unknown Fulfilment Center') AS fulfilment_center_name,
       coalesce(read_text(city), 'Unknown') AS city,
       coalesce(read_id(state), 'Unknown') AS state,
       read_integer(capacity_orders_per_day) AS capacity_orders_per_day
FROM raw_fulfilment_centers
