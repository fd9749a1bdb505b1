SELECT customer_id, customer_name, loyalty_tier, revenue_rank, revenue AS total_revenue,
       days_since_last_order, churn_risk, revenue / paid AS revenue_share
FROM {{ranked_customers}} WHERE is_top AND days_since_last_order > 30
