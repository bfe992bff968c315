-- The sales under the dashboard's opening selection.
SELECT * FROM flat_sales
WHERE year = 2025 AND channel_name IN ('Store', 'eCommerce', 'Mobile App')
  AND category IN ('Dairy', 'Bakery', 'Fresh Produce', 'Pantry') AND membership_type IN ('Silver', 'Gold', 'Platinum')
