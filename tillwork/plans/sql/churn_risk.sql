SELECT customer_id, customer_name, customer_segment, loyalty_tier, total_orders,
       format('${:,.2f}', revenue) AS total_revenue, last_order_date, days_since_last_order, churn_risk
FROM {{customer_activity}}
WHERE revenue > 0 AND churn_risk <> 'Active' ORDER BY last_order_date, revenue DESC, customer_id LIMIT 20
