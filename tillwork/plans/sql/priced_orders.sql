-- Every order with the discount that the rules give it.
SELECT *, least(tier_discount + size_bonus + loyalty_bonus, 25)::DECIMAL(5, 2) AS percent,
       round(total_amount::DECIMAL(20, 2) * (100 - percent) * 0.01, 2) AS discounted
FROM (
    SELECT o.*, loyalty_tier,
           coalesce(sum(total_amount) FILTER (order_status = 'Delivered' AND customer_id IS NOT NULL) OVER (
               PARTITION BY customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ), 0)::DECIMAL(20, 2) AS lifetime_value,
           (5 * coalesce(list_position(['Silver', 'Gold', 'Platinum'], loyalty_tier), 0))::DECIMAL(5, 2)
               AS tier_discount,
           if(total_amount > 1000, 5, 0)::DECIMAL(5, 2) AS size_bonus,
           if(lifetime_value > 5000, 3, 0)::DECIMAL(5, 2) AS loyalty_bonus
    FROM shop_orders o LEFT JOIN shop_customers USING (customer_id)
)
