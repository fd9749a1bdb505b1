SELECT order_id, customer_id, lifetime_value AS customer_lifetime_value, tier_discount, size_bonus, loyalty_bonus,
       percent AS quoted_percent, discounted::DECIMAL(10, 2) AS quoted_amount
FROM {{priced_orders}}
