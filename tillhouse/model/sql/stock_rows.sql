WITH cleaned AS (
    SELECT source_row_id, extract_date, read_id(inventory_record_id) AS inventory_record_id,
           read_date(snapshot_date) AS snapshot_date, read_id(store_id) AS store_id, read_id(product_id) AS product_id,
           read_number(opening_stock) AS opening_stock, read_number(stock_in) AS stock_in,
           read_number(stock_out) AS stock_out, coalesce(read_number(stock_loss), 0) AS stock_loss,
           read_number(closing_stock) AS closing_stock
    FROM raw_inventory_movements
), checked AS (
    SELECT *, concat_ws(' ',
        if(inventory_record_id IS NULL, 'missing inventory_record_id;', NULL),
        if(snapshot_date IS NULL, 'invalid snapshot_date;', NULL),
        if(is_bad(opening_stock), 'invalid opening_stock;', NULL),
        if(is_bad(stock_in), 'invalid stock_in;', NULL),
        if(is_bad(stock_out), 'invalid stock_out;', NULL),
        if(is_bad(stock_loss), 'invalid stock_loss;', NULL),
        if(is_bad(closing_stock), 'invalid closing_stock;', NULL)) AS faults
    FROM cleaned
)
SELECT * EXCLUDE (faults),
       if(faults = '' AND source_row_id > min(source_row_id) OVER (PARTITION BY inventory_record_id, faults),
          'duplicate inventory_record_id;', faults) AS error_reason,
       faults = '' AND source_row_id = min(source_row_id) OVER (PARTITION BY inventory_record_id, faults, extract_date)
           AS valid_in_extract
FROM checked
