SELECT * FROM cube_delivery WHERE year = 2025 AND channel_name IN ('Store', 'eCommerce', 'Mobile App')
