SELECT unnest(['fact_sales.store_key', 'fact_sales.product_key', 'fact_sales.customer_key']) AS key_name,
       unnest([count(*) FILTER (store_id = 'UNKNOWN'), count(*) FILTER (product_id = 'UNKNOWN'),
               count(*) FILTER (customer_id = 'UNKNOWN')]) AS unknown_rows
FROM sale_facts
UNION ALL SELECT 'fact_online_orders.customer_key', count(*) FILTER (customer_id = 'UNKNOWN') FROM order_facts
UNION ALL SELECT 'fact_inventory_daily.product_key', count(*) FILTER (product_id = 'UNKNOWN') FROM stock_facts
UNION ALL SELECT 'fact_procurement.supplier_key', count(*) FILTER (supplier_id = 'UNKNOWN') FROM purchase_facts
