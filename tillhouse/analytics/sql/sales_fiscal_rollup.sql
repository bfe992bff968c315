SELECT (4 - bit_count(grouping(fiscal_year, fiscal_quarter, region, category)))::INTEGER AS level,
       fiscal_year, fiscal_quarter, region, category, count(*) AS transactions,
       count(DISTINCT nullif(customer_id, 'UNKNOWN')) AS customers,
       sum(net_sales)::DOUBLE AS net_sales, sum(gross_profit)::DOUBLE AS gross_profit
FROM flat_sales GROUP BY ROLLUP (fiscal_year, fiscal_quarter, region, category) HAVING count(*) > 0
