SELECT master_id AS customer_id, first(customer_name ORDER BY account) AS customer_name,
       first(email ORDER BY coalesce(email, '') = '', account) AS email,
       first(phone ORDER BY coalesce(phone, '') = '', account) AS phone,
       first(customer_segment ORDER BY coalesce(customer_segment, '') = '', account) AS customer_segment,
       min(registration_date) AS registration_date,
       first(city ORDER BY account) AS city, first(state ORDER BY account) AS state,
       first(loyalty_tier ORDER BY tier_place NULLS LAST, account) AS loyalty_tier, count(*) - 1 AS accounts_closed
FROM (
    SELECT * RENAME (customer_id AS account),
           list_position(['Platinum', 'Gold', 'Silver', 'Bronze'], loyalty_tier) AS tier_place
    FROM {{customer_masters}}
)
GROUP BY master_id HAVING accounts_closed > 0
