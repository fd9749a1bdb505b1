SELECT customer_id, loyalty_tier, total_orders, revenue AS total_revenue,
       mean_amount::DECIMAL(14, 6) AS avg_order_value, last_order_date, churn_risk
FROM {{customer_activity}} WHERE total_orders > 0
