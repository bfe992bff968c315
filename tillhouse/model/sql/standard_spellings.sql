-- The built-in value map: each standard value in any case, and the known misspellings.
SELECT map_group, lower(standard_value) AS spelling, standard_value
FROM (
    SELECT map_group, unnest(standard_values) AS standard_value
    FROM (VALUES
        ('store_type', ['Supermarket', 'Liquor', 'Express', 'Online Hub']),
        ('product_category', ['Dairy', 'Bakery', 'Frozen', 'Fresh Produce', 'Meat & Seafood', 'Beverages',
                              'Household', 'Pantry', 'Misc']),
        ('promotion_type', ['Percentage Discount', 'Clearance', 'Seasonal', 'Free Delivery', 'Loyalty Points']),
        ('channel_name', ['Store', 'eCommerce', 'Click & Collect', 'Home Delivery', 'Mobile App']),
        ('order_status', ['received', 'processing', 'fulfilled', 'cancelled']),
        ('delivery_status', ['delivered', 'in transit', 'failed']),
        ('po_status', ['received', 'ordered', 'cancelled'])
    ) AS listed (map_group, standard_values)
)
UNION ALL VALUES
    ('store_type', 'super market', 'Supermarket'), ('promotion_type', 'discountt', 'Percentage Discount'),
    ('channel_name', 'e-commerce', 'eCommerce'), ('order_status', 'recieved', 'received'),
    ('delivery_status', 'delivred', 'delivered'), ('po_status', 'recieved', 'received')
