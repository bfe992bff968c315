-- The sales fact of a rebuild, with exact amounts.
SELECT transaction_id, transaction_date AS full_date, day_key(transaction_date) AS date_key,
       if(store_id IN (SELECT store_id FROM store_members), store_id, 'UNKNOWN') AS store_id,
       if(product_id IN (SELECT product_id FROM product_members), product_id, 'UNKNOWN') AS product_id,
       if(customer_id IN (SELECT customer_id FROM customer_members), customer_id, 'UNKNOWN') AS customer_id,
       if(promotion_id IN (SELECT promotion_id FROM promotion_members), promotion_id, 'NONE') AS promotion_id,
       payment_method_id,
       if(channel_id IN (SELECT channel_id FROM channel_members), channel_id, 'UNKNOWN') AS channel_id,
       quantity AS quantity_sold, unit_price, gross_sale AS total_sales_amount, discount_amount,
       gross_sale - discount_amount AS net_sales, sales_cost, net_sales - sales_cost AS gross_profit,
       to_rate(gross_profit, net_sales) AS gross_margin_pct,
       coalesce(to_rate(discount_amount, gross_sale), 0) AS discount_pct, currency
FROM sale_rows WHERE error_reason = ''
