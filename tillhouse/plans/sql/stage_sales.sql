SELECT * EXCLUDE (extract_date, error_reason, valid_in_extract) REPLACE (
           quantity::DOUBLE AS quantity, unit_price::DOUBLE AS unit_price, gross_sale::DOUBLE AS gross_sale,
           discount_amount::DOUBLE AS discount_amount, sales_cost::DOUBLE AS sales_cost),
       if(error_reason = '', 1, 0) AS is_valid, error_reason
FROM sale_rows
