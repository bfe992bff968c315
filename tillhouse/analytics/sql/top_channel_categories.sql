SELECT (row_number() OVER (ORDER BY sum(net_sales) DESC, channel_name, category))::INTEGER AS position,
       channel_name, category, sum(net_sales)::DOUBLE AS net_sales
FROM flat_sales GROUP BY channel_name, category ORDER BY 1 LIMIT 15
