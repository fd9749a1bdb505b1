SELECT revenue_rank, customer_id, customer_name, customer_segment, loyalty_tier, total_orders,
       format('${:,.2f}', revenue) AS total_revenue, format('${:,.2f}', round(mean_amount, 2)) AS avg_order_value,
       (100 * revenue_rank / paying)::DECIMAL(38, 10)::DECIMAL(5, 2) AS percentile
FROM {{ranked_customers}} WHERE is_top ORDER BY revenue_rank
