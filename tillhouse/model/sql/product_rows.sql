SELECT source_row_id, extract_date, read_id(product_id) AS id,
       source_row_id = min(source_row_id) OVER (PARTITION BY id) AS is_first,
       source_row_id = min(source_row_id) OVER (PARTITION BY id, extract_date) AS is_first_in_extract,
       concat_ws(' ', if(is_bad(price), 'invalid unit_price;', NULL), if(is_bad(cost), 'invalid unit_cost;', NULL))
           AS faults,
       coalesce(read_text(product_name), 'Unknown Product') AS product_name,
       coalesce(read_text(brand), 'Unknown') AS brand,
       coalesce(standard_value, read_text(category), 'Unknown') AS category,
       coalesce(read_text(subcategory), 'Unknown') AS subcategory,
       price::DOUBLE AS unit_price,
       cost::DOUBLE AS unit_cost,
       coalesce(read_flag(is_active), 0) AS is_active,
       to_rate(price - cost, price)::DOUBLE AS standard_margin_pct
FROM (SELECT *, read_number(unit_price) AS price, read_number(unit_cost) AS cost FROM raw_products)
LEFT JOIN standard_spellings ON map_group = 'product_category' AND spelling = lower(read_text(category))
