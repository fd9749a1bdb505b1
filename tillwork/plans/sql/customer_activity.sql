-- Every stored customer with the totals of their orders.
-- DuckDB divides in doubles. Here and elsewhere, a cast to many places restores an exact half before rounding.
SELECT c.*, coalesce(t.orders, 0) AS total_orders, t.* EXCLUDE (customer_id, orders),
       (DATE '2024-07-01' - last_order_date)::INT AS days_since_last_order,
       CASE WHEN days_since_last_order <= 30 THEN 'Active'
            WHEN days_since_last_order <= 60 THEN 'Low Risk'
            WHEN days_since_last_order <= 90 THEN 'Medium Risk'
            WHEN days_since_last_order > 90 THEN 'High Risk' END AS churn_risk
FROM shop_customers c
LEFT JOIN (
    SELECT customer_id, count(*) AS orders, sum(total_amount)::DECIMAL(20, 2) AS revenue,
           avg(total_amount)::DECIMAL(38, 10) AS mean_amount, max(order_date) AS last_order_date
    FROM shop_orders GROUP BY ALL
) t USING (customer_id)
