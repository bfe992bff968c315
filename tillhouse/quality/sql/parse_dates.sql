SELECT raw_text, read_date(raw_text) AS parsed_date, day_key(parsed_date) AS date_key, cells
FROM (SELECT raw_text, count(*) AS cells FROM raw_cells WHERE kind = 'DATE' AND raw_text IS NOT NULL GROUP BY raw_text)
