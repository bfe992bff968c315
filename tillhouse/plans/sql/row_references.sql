-- Each reference of each staged transaction row, in lookup order, and whether a rebuild finds what it names.
WITH named AS (
    SELECT 'raw_sales_transactions' AS raw_table, 'trf_sales' AS source_table, transaction_id AS source_id,
           error_reason,
           ['store_id', 'product_id', 'customer_id', 'promotion_id', 'channel_id'] AS column_names,
           [store_id, product_id, customer_id, promotion_id, channel_id] AS ids
    FROM sale_rows
    UNION ALL SELECT 'raw_online_orders', 'trf_online_orders', online_order_id, error_reason,
        ['customer_id', 'fulfilment_center_id', 'channel_id'], [customer_id, fulfilment_center_id, channel_id]
    FROM order_rows
    UNION ALL SELECT 'raw_inventory_movements', 'trf_inventory', inventory_record_id, error_reason,
        ['store_id', 'product_id'], [store_id, product_id]
    FROM stock_rows
    UNION ALL SELECT 'raw_delivery_logs', 'trf_delivery', delivery_id, error_reason, ['online_order_id'],
        [online_order_id]
    FROM delivery_rows
    UNION ALL SELECT 'raw_purchase_orders', 'trf_procurement', purchase_order_id, error_reason,
        ['supplier_id', 'product_id'], [supplier_id, product_id]
    FROM purchase_rows
), loaded AS (
    SELECT 'store_id' AS column_name, store_id AS id FROM store_members
    UNION ALL SELECT 'product_id', product_id FROM product_members
    UNION ALL SELECT 'customer_id', customer_id FROM customer_members
    UNION ALL SELECT 'promotion_id', promotion_id FROM promotion_members
    UNION ALL SELECT 'channel_id', channel_id FROM channel_members
    UNION ALL SELECT 'supplier_id', supplier_id FROM supplier_members
    UNION ALL SELECT 'fulfilment_center_id', fulfilment_center_id FROM fulfilment_center_members
    UNION ALL SELECT 'online_order_id', online_order_id FROM order_rows WHERE error_reason = ''
)
SELECT r.*, loaded.id IS NOT NULL AS is_found
FROM (
    SELECT raw_table, source_table, source_id, error_reason, unnest(column_names) AS column_name, unnest(ids) AS id,
           generate_subscripts(ids, 1) AS place
    FROM named
) AS r
LEFT JOIN loaded ON loaded.column_name = r.column_name AND loaded.id = r.id
