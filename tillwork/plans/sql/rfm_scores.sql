SELECT customer_id, days_since_last_order, total_orders, revenue AS total_revenue,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM {{customer_activity}} WHERE revenue > 0 AND last_order_date IS NOT NULL
