SELECT channel_name,
       sum(if(membership_type = 'Bronze', net_sales, 0))::DOUBLE AS bronze,
       sum(if(membership_type = 'Silver', net_sales, 0))::DOUBLE AS silver,
       sum(if(membership_type = 'Gold', net_sales, 0))::DOUBLE AS gold,
       sum(if(membership_type = 'Platinum', net_sales, 0))::DOUBLE AS platinum,
       sum(if(membership_type = 'None', net_sales, 0))::DOUBLE AS no_membership,
       sum(if(membership_type = 'Unknown', net_sales, 0))::DOUBLE AS unknown_customer
FROM flat_sales GROUP BY ALL
