SELECT if(region IS NULL, 'category', 'store') AS level, region, store_name, category,
       sum(closing_stock)::DOUBLE AS closing_stock, sum(stock_loss)::DOUBLE AS total_stock_loss,
       sum(shrinkage_rate)::DOUBLE / count(*) AS avg_shrinkage_rate
FROM flat_stock GROUP BY GROUPING SETS ((category), (region, store_name, category))
