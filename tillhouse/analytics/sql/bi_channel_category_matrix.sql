SELECT ['cell', 'channel', 'category', 'total'][grouping(channel_name, category) + 1] AS level, channel_name, category,
       sum(net_sales)::DOUBLE AS net_sales,
       sum(net_sales)::DOUBLE / (SELECT nullif(sum(net_sales), 0) FROM sale_facts) AS sales_share
FROM flat_sales GROUP BY CUBE (channel_name, category) HAVING count(*) > 0
