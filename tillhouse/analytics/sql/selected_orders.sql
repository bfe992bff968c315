SELECT * FROM flat_orders
WHERE year = 2025 AND channel_name IN ('Store', 'eCommerce', 'Mobile App')
  AND membership_type IN ('Silver', 'Gold', 'Platinum')
