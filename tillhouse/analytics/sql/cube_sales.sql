SELECT transaction_id, full_date, year, quarter, quarter_name, month, month_name, year_month, week_number, is_weekend,
       fiscal_year, fiscal_quarter, store_id, store_name, store_type, store_city, store_state, region,
       product_id, product_name, brand, category, subcategory, customer_id, gender, age_group, membership_type,
       promotion_type, payment_method_id, channel_name, channel_group,
       COLUMNS('quantity|sales|discount_amount|gross|discount_pct')::DOUBLE, currency
FROM flat_sales
