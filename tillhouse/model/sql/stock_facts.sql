SELECT inventory_record_id, snapshot_date AS full_date, day_key(snapshot_date) AS snapshot_date_key,
       if(store_id IN (SELECT store_id FROM store_members), store_id, 'UNKNOWN') AS store_id,
       if(product_id IN (SELECT product_id FROM product_members), product_id, 'UNKNOWN') AS product_id,
       opening_stock, stock_in, stock_out, stock_loss, closing_stock,
       opening_stock + stock_in - stock_out - stock_loss AS calculated_closing_stock,
       closing_stock - calculated_closing_stock AS stock_variance, abs(stock_variance) AS stock_variance_abs,
       coalesce(to_rate(stock_loss, opening_stock + stock_in), 0) AS shrinkage_rate
FROM stock_rows WHERE error_reason = ''
