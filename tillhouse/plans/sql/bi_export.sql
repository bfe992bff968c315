SELECT table_name, row_count, coalesce(total, 0)::DOUBLE AS check_total
FROM (
    SELECT 'dim_date' AS table_name, count(*) AS row_count, sum(length(month_name))::DOUBLE AS total FROM load_dim_date
    UNION ALL SELECT 'dim_store', count(*), sum(length(store_name)) FROM store_members
    UNION ALL SELECT 'dim_product', count(*), sum(length(product_name)) FROM product_members
    UNION ALL SELECT 'dim_customer', count(*), sum(length(email)) FROM customer_members
    UNION ALL SELECT 'dim_channel', count(*), sum(length(description)) FROM channel_members
    UNION ALL SELECT 'dim_fulfilment_center', count(*), sum(length(fulfilment_center_name))
    FROM fulfilment_center_members
    UNION ALL SELECT 'fact_sales', count(*), sum(net_sales) FROM sale_facts
    UNION ALL SELECT 'fact_online_orders', count(*), sum(total_order_value) FROM order_facts
    UNION ALL SELECT 'fact_inventory_daily', count(*), sum(closing_stock) FROM stock_facts
    UNION ALL SELECT 'fact_delivery_performance', count(*), sum(delay_minutes) FROM load_fact_delivery_performance
)
