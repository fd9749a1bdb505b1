SELECT customer_id, customer_name, customer_segment, loyalty_tier, city, state, total_orders,
       revenue AS total_revenue, mean_amount::DECIMAL(14, 6) AS avg_order_value,
       last_order_date, days_since_last_order
FROM {{customer_activity}}
