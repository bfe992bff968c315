WITH offered AS (
    SELECT DISTINCT unnest(['channel_name', 'region', 'category', 'membership_type']) AS filter_name,
           unnest([channel_name, region, category, membership_type]) AS option_value
    FROM flat_sales
    UNION ALL SELECT unnest(['first_date', 'last_date']), unnest([min(full_date), max(full_date)])::VARCHAR
    FROM (SELECT full_date FROM sale_facts UNION SELECT full_date FROM order_facts UNION SELECT full_date
    FROM stock_facts)
)
SELECT *, (row_number() OVER (PARTITION BY filter_name ORDER BY option_value))::INTEGER AS position
FROM offered WHERE option_value IS NOT NULL
