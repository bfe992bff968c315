WITH filled AS (
    SELECT 'raw_sales_transactions' AS source_table, count(*) AS n, count(DISTINCT transaction_id) AS ids,
           ['transaction_id', 'transaction_date'] AS names, [count(transaction_id), count(transaction_date)] AS counts
    FROM sale_rows
    UNION ALL SELECT 'raw_online_orders', count(*), count(DISTINCT online_order_id),
        ['online_order_id', 'order_date'], [count(online_order_id), count(order_date)]
    FROM order_rows
    UNION ALL SELECT 'raw_inventory_movements', count(*), count(DISTINCT inventory_record_id),
        ['inventory_record_id', 'snapshot_date'], [count(inventory_record_id), count(snapshot_date)]
    FROM stock_rows
    UNION ALL SELECT 'raw_delivery_logs', count(*), count(DISTINCT delivery_id),
        ['delivery_id', 'online_order_id', 'promised_delivery_date', 'actual_delivery_date'],
        [count(delivery_id), count(online_order_id), count(promised_delivery_date), count(actual_delivery_date)]
    FROM delivery_rows
    UNION ALL SELECT 'raw_purchase_orders', count(*), count(DISTINCT purchase_order_id),
        ['purchase_order_id', 'purchase_order_date'], [count(purchase_order_id), count(purchase_order_date)]
    FROM purchase_rows
), referring (source_table, names) AS (VALUES
    ('raw_sales_transactions', ['store_id', 'product_id', 'customer_id', 'promotion_id', 'channel_id']),
    ('raw_online_orders', ['customer_id', 'fulfilment_center_id', 'channel_id']),
    ('raw_inventory_movements', ['store_id', 'product_id']),
    ('raw_delivery_logs', ['online_order_id']),
    ('raw_purchase_orders', ['supplier_id', 'product_id'])
)
SELECT *, 0::BIGINT AS loaded_violations
FROM (
    SELECT source_table, 'unique' AS check_type, names[1] AS column_name, counts[1] - ids AS staged_violations
    FROM filled
    UNION ALL SELECT source_table, 'not_null', unnest(names), n - unnest(counts) FROM filled
    UNION ALL SELECT c.source_table, 'reference', c.name, count(r.id)
    FROM (SELECT source_table, unnest(names) AS name FROM referring) AS c
    LEFT JOIN row_references AS r ON r.raw_table = c.source_table AND r.column_name = c.name AND NOT r.is_found
    GROUP BY c.source_table, c.name
)
