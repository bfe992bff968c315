WITH sold AS (
    SELECT product_id, strftime(full_date, '%Y-%m') AS year_month, sum(quantity_sold) AS quantity_sold,
           sum(net_sales) AS net_sales
    FROM sale_facts GROUP BY ALL
), bought AS (
    SELECT product_id, strftime(full_date, '%Y-%m') AS year_month, sum(ordered_qty) AS ordered_qty,
           sum(received_qty) AS received_qty, sum(purchase_amount) AS purchase_amount
    FROM purchase_facts GROUP BY ALL
), counted AS (
    SELECT product_id, year_month, sum(stock_loss) AS stock_loss, sum(closing_stock) FILTER (age = 1) AS last_closing
    FROM (
        SELECT *, strftime(full_date, '%Y-%m') AS year_month, row_number() OVER (
            PARTITION BY product_id, store_id, year_month ORDER BY full_date DESC, inventory_record_id DESC) AS age
        FROM stock_facts
    )
    GROUP BY ALL
)
SELECT product_id, year_month, coalesce(COLUMNS('sold|sales|qty|amount|loss'), 0)::DOUBLE,
       last_closing::DOUBLE AS last_closing_stock
FROM sold FULL JOIN bought USING (product_id, year_month) FULL JOIN counted USING (product_id, year_month)
