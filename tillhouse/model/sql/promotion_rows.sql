SELECT source_row_id, extract_date, read_id(promotion_id) AS id,
       source_row_id = min(source_row_id) OVER (PARTITION BY id) AS is_first,
       source_row_id = min(source_row_id) OVER (PARTITION BY id, extract_date) AS is_first_in_extract,
       concat_ws(' ',
           if(is_bad(rate), 'invalid discount_rate;', NULL),
           if(starts IS NULL, 'invalid start_date;', NULL),
           if(ends IS NULL, 'invalid end_date;', NULL),
           if(ends < starts, 'end_date before start_date;', NULL)) AS faults,
       coalesce(read_text(promotion_name), 'Unknown Promotion') AS promotion_name,
       coalesce(standard_value, read_text(promotion_type), 'Unknown') AS promotion_type,
       rate::DOUBLE AS discount_rate,
       day_key(starts) AS start_date_key,
       day_key(ends) AS end_date_key
FROM (
    SELECT *, read_number(discount_rate) AS rate, read_date(start_date) AS starts, read_date(end_date) AS ends
    FROM raw_promotions
)
LEFT JOIN standard_spellings ON map_group = 'promotion_type' AND spelling = lower(read_text(promotion_type))
