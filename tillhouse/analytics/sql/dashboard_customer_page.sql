WITH panels (panel, label, measures, figures) AS (
    SELECT 'kpi', 'all', ['customers', 'avg_transaction_value'], [count(DISTINCT customer_id), avg(net_sales)::DOUBLE]
    FROM selected_sales
    UNION ALL SELECT 'top_channel', coalesce(first(channel_name ORDER BY net DESC, channel_name), '-'),
        ['net_sales'], [max(net)]
    FROM (SELECT channel_name, sum(net_sales) AS net FROM selected_sales GROUP BY ALL)
    UNION ALL SELECT 'top_membership', coalesce(first(membership_type ORDER BY net DESC, membership_type), '-'),
        ['net_sales'], [max(net)]
    FROM (SELECT membership_type, sum(net_sales) AS net FROM selected_sales GROUP BY ALL)
    UNION ALL SELECT 'segment', concat_ws('|', channel_name, membership_type, age_group), ['customers', 'net_sales'],
        [count(DISTINCT customer_id), sum(net_sales)]
    FROM selected_sales GROUP BY channel_name, membership_type, age_group
    UNION ALL SELECT 'membership', membership_type, ['net_sales'], [sum(net_sales)]
    FROM selected_sales GROUP BY membership_type
    UNION ALL SELECT 'age', age_group, ['transactions'], [count(*)] FROM selected_sales GROUP BY age_group
    UNION ALL SELECT 'channel_membership', channel_name || '|' || tier, ['net_sales'],
        [sum(net_sales) FILTER (membership_type = tier)]
    FROM (SELECT *, unnest((SELECT list(DISTINCT membership_type) FROM selected_sales)) AS tier FROM selected_sales)
    GROUP BY channel_name, tier
)
SELECT * REPLACE (coalesce(value, 0) AS value)
FROM (SELECT panel, label, unnest(measures) AS measure, unnest(figures) AS value FROM panels)
