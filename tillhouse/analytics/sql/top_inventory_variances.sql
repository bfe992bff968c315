SELECT (row_number() OVER (ORDER BY sum(stock_variance_abs) DESC, region, store_name, category))::INTEGER AS position,
       region, store_name, category, sum(closing_stock)::DOUBLE AS total_closing_stock,
       sum(stock_variance_abs)::DOUBLE AS total_abs_stock_variance, mean_percent(shrinkage_rate) AS avg_shrinkage_pct
FROM flat_stock GROUP BY region, store_name, category ORDER BY 1 LIMIT 20
