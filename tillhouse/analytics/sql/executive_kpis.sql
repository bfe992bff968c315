SELECT *
FROM (
    SELECT sum_cents(net_sales) AS total_net_sales, sum_cents(gross_profit) AS total_gross_profit,
           to_percent(sum(gross_profit), sum(net_sales)) AS gross_margin_pct,
           count(DISTINCT transaction_id) AS total_sales_transactions
    FROM sale_facts
)
POSITIONAL JOIN (
    SELECT count(*) AS total_online_orders, sum_cents(total_order_value) AS total_online_order_value,
           mean_percent(fulfilled_flag) AS fulfilment_rate_pct
    FROM order_facts
)
POSITIONAL JOIN (SELECT mean_percent(on_time_flag) AS on_time_delivery_pct FROM load_fact_delivery_performance)
POSITIONAL JOIN (SELECT mean_percent(shrinkage_rate) AS avg_inventory_shrinkage_pct FROM stock_facts)
