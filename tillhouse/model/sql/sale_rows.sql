-- Every raw sale, cleaned, with exact amounts. Like the other transaction tables' rows, it has its verdict
-- when the whole table is one batch, and tells whether it is valid when its extract is staged alone.
WITH cleaned AS (
    SELECT source_row_id, extract_date, read_id(transaction_id) AS transaction_id,
           read_date(transaction_date) AS transaction_date, read_id(store_id) AS store_id,
           read_id(product_id) AS product_id, read_id(customer_id) AS customer_id,
           read_id(promotion_id) AS promotion_id, read_id(payment_method_id) AS payment_method_id,
           read_id(channel_id) AS channel_id, read_number(quantity) AS quantity,
           read_number(unit_price) AS unit_price, read_number(gross_sale) AS gross_sale,
           coalesce(read_number(discount_amount), 0) AS discount_amount, read_number(sales_cost) AS sales_cost,
           if(read_id(currency) = 'USD', 'USD', 'AUD') AS currency
    FROM raw_sales_transactions
), checked AS (
    SELECT *, nullif(concat_ws(' ',
        if(transaction_date IS NULL, 'invalid transaction_date;', NULL),
        if(is_bad(quantity), 'invalid quantity;', NULL),
        if(is_bad(gross_sale), 'invalid gross_sale;', NULL),
        if(is_bad(discount_amount), 'invalid discount_amount;', NULL),
        if(discount_amount > gross_sale, 'discount exceeds gross_sale;', NULL),
        if(is_bad(sales_cost), 'invalid sales_cost;', NULL)), '') AS faults
    FROM cleaned
)
SELECT * EXCLUDE (faults),
       concat_ws(' ',
           if(transaction_id IS NULL, 'missing transaction_id;', NULL),
           if(source_row_id > min(source_row_id) OVER (PARTITION BY transaction_id), 'duplicate transaction_id;', NULL),
           faults) AS error_reason,
       transaction_id IS NOT NULL AND faults IS NULL
           AND source_row_id = min(source_row_id) OVER (PARTITION BY transaction_id, extract_date) AS valid_in_extract
FROM checked
