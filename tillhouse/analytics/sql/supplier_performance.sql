SELECT supplier_name, count(*) AS purchase_orders, sum_cents(purchase_amount) AS total_purchase_amount,
       mean_percent(fill_rate) AS avg_fill_rate_pct, mean_percent(late_delivery_flag) AS late_delivery_percentage
FROM purchase_facts JOIN supplier_members USING (supplier_id) GROUP BY ALL ORDER BY 3 DESC, 1
