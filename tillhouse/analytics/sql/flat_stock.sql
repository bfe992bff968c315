SELECT *
FROM stock_facts
JOIN calendar_days USING (full_date)
JOIN (SELECT * RENAME (city AS store_city, state AS store_state) FROM store_members) USING (store_id)
JOIN product_members USING (product_id)
