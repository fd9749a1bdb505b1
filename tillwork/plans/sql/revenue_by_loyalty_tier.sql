SELECT loyalty_tier, count(*) AS customer_count, format('${:,.2f}', sum(revenue)) AS total_revenue,
       format('${:,.2f}', round(avg(revenue)::DECIMAL(38, 8), 2)) AS avg_revenue_per_customer,
       (100 * sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0))::DECIMAL(38, 10)::DECIMAL(20, 2)
           AS pct_of_total_revenue
FROM {{customer_activity}}
GROUP BY loyalty_tier
ORDER BY list_position(['Platinum', 'Gold', 'Silver', 'Bronze'], loyalty_tier) NULLS FIRST, loyalty_tier NULLS FIRST
