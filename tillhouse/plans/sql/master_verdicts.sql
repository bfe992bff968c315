SELECT source_table, source_row_id, extract_date, id AS source_id,
       concat_ws(' ',
           if(id IS NULL, 'missing ' || id_name || ';', NULL),
           if(is_first, NULL, 'duplicate ' || id_name || ';'),
           nullif(faults, '')) AS error_reason,
       id IS NOT NULL AND is_first_in_extract AND faults = '' AS valid_in_extract
FROM (
    SELECT 'raw_stores' AS source_table, 'store_id' AS id_name, * FROM store_rows
    UNION ALL BY NAME SELECT 'raw_products' AS source_table, 'product_id' AS id_name, * FROM product_rows
    UNION ALL BY NAME SELECT 'raw_customers' AS source_table, 'customer_id' AS id_name, * FROM customer_rows
    UNION ALL BY NAME SELECT 'raw_promotions' AS source_table, 'promotion_id' AS id_name, * FROM promotion_rows
    UNION ALL BY NAME SELECT 'raw_channels' AS source_table, 'channel_id' AS id_name, * FROM channel_rows
    UNION ALL BY NAME SELECT 'raw_suppliers' AS source_table, 'supplier_id' AS id_name, * FROM supplier_rows
    UNION ALL BY NAME
    SELECT 'raw_fulfilment_centers' AS source_table, 'fulfilment_center_id' AS id_name, * FROM fulfilment_center_rows
)
