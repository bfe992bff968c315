SELECT region, store_name, category, count(*) AS inventory_records, sum_cents(closing_stock) AS total_closing_stock,
       sum_cents(stock_variance_abs) AS total_abs_stock_variance, mean_percent(shrinkage_rate) AS avg_shrinkage_pct
FROM flat_stock GROUP BY ALL ORDER BY 6 DESC, 1, 2, 3
