SELECT source_row_id, extract_date, read_id(supplier_id) AS id,
       source_row_id = min(source_row_id) OVER (PARTITION BY id) AS is_first,
       source_row_id = min(source_row_id) OVER (PARTITION BY id, extract_date) AS is_first_in_extract,
       if(is_bad(read_integer(lead_time_days)), 'invalid lead_time_days;', '') AS faults,
       coalesce(read_text(supplier_name), 'Unknown Supplier') AS supplier_name,
       coalesce(read_text(supplier_type), 'Unknown') AS supplier_type,
       coalesce(read_text(city), 'Unknown') AS city,
       coalesce(read_id(state), 'Unknown') AS state,
       read_integer(lead_time_days) AS lead_time_days
FROM raw_suppliers
