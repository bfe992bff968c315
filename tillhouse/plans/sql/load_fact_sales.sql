SELECT transaction_id, date_key, store_id, product_id, customer_id, promotion_id, payment_method_id, channel_id,
       COLUMNS('quantity|price|sales|discount|gross')::DOUBLE, currency
FROM sale_facts
