-- The customer with the n-th highest revenue gets the n-th best of the tiers that are held today.
WITH members AS (
    SELECT customer_id, loyalty_tier, list_position(['Platinum', 'Gold', 'Silver', 'Bronze'], loyalty_tier) AS place,
           coalesce(sum(total_amount) FILTER (
               order_status = 'Delivered' AND DATE '2024-07-01' - order_date BETWEEN 0 AND 364
           ), 0)::DECIMAL(20, 2) AS qualifying_revenue
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id) WHERE place > 0 GROUP BY 1, 2, 3
)
SELECT customer_id, loyalty_tier, qualifying_revenue, revenue_rank, earned_tier, place - earned_place AS tiers_gained
FROM (SELECT *, row_number() OVER (ORDER BY qualifying_revenue DESC, place, customer_id) AS revenue_rank FROM members)
JOIN (
    SELECT loyalty_tier AS earned_tier, place AS earned_place, row_number() OVER (ORDER BY place) AS revenue_rank
    FROM members
) USING (revenue_rank)
WHERE earned_tier <> loyalty_tier
