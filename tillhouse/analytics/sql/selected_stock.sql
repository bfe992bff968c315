SELECT * FROM flat_stock WHERE year = 2025 AND category IN ('Dairy', 'Bakery', 'Fresh Produce', 'Pantry')
