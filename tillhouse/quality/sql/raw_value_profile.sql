SELECT source_table, column_name, count(*) AS row_count, count(*) - count(text) AS missing_values,
       count(*) FILTER (text != raw_text) AS padded_values, count(text) - count(as_read) AS unreadable_values,
       count(DISTINCT as_read) AS distinct_values
FROM (
    SELECT *, read_text(raw_text) AS text,
           CASE kind WHEN 'TEXT' THEN read_text(raw_text) WHEN 'ID' THEN read_id(raw_text)
               WHEN 'DATE' THEN (read_date(raw_text))::VARCHAR WHEN 'NUM' THEN (read_number(raw_text))::VARCHAR
               WHEN 'INT' THEN (read_integer(raw_text))::VARCHAR ELSE (read_flag(raw_text))::VARCHAR END AS as_read
    FROM raw_cells
)
GROUP BY source_table, column_name
