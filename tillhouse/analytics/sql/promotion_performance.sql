SELECT promotion_id, promotion_type, discount_rate, count(transaction_id) AS transactions,
       count(*) FILTER (date_key < start_date_key OR date_key > end_date_key) AS outside_period_transactions,
       coalesce(sum(net_sales), 0)::DOUBLE AS net_sales, coalesce(sum(gross_profit), 0)::DOUBLE AS gross_profit,
       coalesce(sum(discount_amount), 0)::DOUBLE AS discount_amount,
       sum(discount_amount)::DOUBLE / nullif(sum(total_sales_amount), 0) AS realised_discount_rate
FROM promotion_members LEFT JOIN sale_facts USING (promotion_id)
WHERE promotion_id != 'NONE' GROUP BY ALL
