WITH days AS (
    SELECT 'trf_sales' AS source_table, transaction_id AS source_id, full_date FROM sale_facts
    UNION ALL SELECT 'trf_online_orders', online_order_id, full_date FROM order_facts
    UNION ALL SELECT 'trf_inventory', inventory_record_id, full_date FROM stock_facts
    UNION ALL SELECT 'trf_procurement', purchase_order_id, full_date FROM purchase_facts
), unresolved AS (
    SELECT column_name[:-4] AS name, id, count(*) AS facts, min(full_date) AS first_date, max(full_date) AS last_date
    FROM row_references JOIN days USING (source_table, source_id)
    WHERE error_reason = '' AND NOT is_found AND id IS NOT NULL
    GROUP BY ALL
)
SELECT 'dim_' || name AS dimension_name, id AS member_id,
       if(EXISTS (SELECT 1 FROM master_verdicts WHERE source_table = 'raw_' || name || 's' AND source_id = id),
          'rejected', 'never sent') AS cause,
       facts, first_date, last_date
FROM unresolved
