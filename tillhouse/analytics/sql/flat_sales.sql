-- Each sale with all that is known of its day and members, amounts still exact.
SELECT *,
       if(contains(lower(channel_group), 'online')
           OR regexp_matches(lower(channel_name), 'ecommerce|mobile|delivery|click'),
          'Digital / Online', 'Store / Offline') AS channel_type
FROM sale_facts
JOIN calendar_days USING (date_key, full_date)
JOIN (SELECT * RENAME (city AS store_city, state AS store_state) FROM store_members) USING (store_id)
JOIN (SELECT * EXCLUDE (unit_price) FROM product_members) USING (product_id)
JOIN customer_members USING (customer_id)
JOIN promotion_members USING (promotion_id)
JOIN channel_members USING (channel_id)
