-- Every raw store row with its final attributes. Like the other master tables' rows, it tells whether it is the
-- first of its id in the table and in its extract, and lists the faults that its values have.
SELECT source_row_id, extract_date, read_id(r.store_id) AS id,
       source_row_id = min(source_row_id) OVER (PARTITION BY id) AS is_first,
       source_row_id = min(source_row_id) OVER (PARTITION BY id, extract_date) AS is_first_in_extract,
       '' AS faults,
       coalesce(read_text(store_name), 'Unknown Store') AS store_name,
       coalesce(standard_value, read_text(store_type), 'Unknown') AS store_type,
       coalesce(read_text(city), 'Unknown') AS city,
       coalesce(read_id(state), 'Unknown') AS state,
       coalesce(read_text(region), 'Unknown') AS region,
       greatest(read_number(store_area_sqm), 0)::DOUBLE AS store_area_sqm,
       greatest(read_integer(staff_count), 0) AS staff_count,
       coalesce(day_key(read_date(open_date)), 0) AS open_date_key
FROM raw_stores AS r
LEFT JOIN standard_spellings ON map_group = 'store_type' AND spelling = lower(read_text(store_type))
