SELECT inventory_record_id, full_date, year, quarter, quarter_name, month, month_name, year_month, week_number,
       store_id, store_name, store_city, store_state, region, product_id, product_name, category, subcategory,
       COLUMNS('stock|shrinkage')::DOUBLE
FROM flat_stock
