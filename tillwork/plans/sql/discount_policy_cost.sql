SELECT cap_percent, loyalty_tier, count(*) AS order_count, count(*) FILTER (percent > cap_percent) AS capped_orders,
       sum(total_amount)::DECIMAL(20, 2) AS amount_before,
       sum(round(total_amount::DECIMAL(20, 2) * (100 - least(percent, cap_percent)) * 0.01, 2))::DECIMAL(20, 2)
           AS amount_after,
       (amount_before - amount_after)::DECIMAL(20, 2) AS discount_cost
FROM (SELECT *, unnest([10, 15, 20, 25]) AS cap_percent FROM {{priced_orders}})
WHERE order_status = 'Pending' AND total_amount IS NOT NULL GROUP BY 1, 2
