SELECT category, sum_cents(stock_variance) AS total_stock_variance, mean_percent(shrinkage_rate) AS avg_shrinkage_pct
FROM flat_stock GROUP BY category ORDER BY abs(total_stock_variance) DESC, 1
