WITH spellings AS (
    SELECT if(column_name = 'category', 'product_category', column_name) AS map_group,
           read_text(raw_text) AS raw_value, count(*) AS row_count
    FROM raw_cells
    WHERE column_name IN ('store_type', 'category', 'promotion_type', 'channel_name') OR column_name LIKE '%status'
    GROUP BY ALL
)
SELECT s.map_group, raw_value,
       coalesce(standard_value, if(s.map_group LIKE '%status', coalesce(lower(raw_value), 'unknown'), raw_value),
           'Unknown')
           AS standard_value,
       if(spelling IS NULL, 0, 1) AS is_mapped, row_count
FROM spellings AS s
LEFT JOIN standard_spellings AS m ON m.map_group = s.map_group AND spelling = lower(raw_value)
