SELECT customer_id, customer_name, loyalty_tier, count(*) AS order_days, sum(spent)::DECIMAL(20, 2) AS total_revenue,
       avg(gap)::DECIMAL(38, 10)::DECIMAL(20, 2) AS usual_gap_days, max(gap)::INT AS longest_gap_days,
       (DATE '2024-07-01' - max(order_date))::INT AS days_since_last_order
FROM (
    SELECT customer_id, order_date, sum(total_amount) AS spent,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM shop_orders WHERE order_date <= DATE '2024-07-01' GROUP BY 1, 2
)
JOIN shop_customers USING (customer_id)
GROUP BY 1, 2, 3
HAVING order_days >= 4 AND days_since_last_order > longest_gap_days AND days_since_last_order > 2 * usual_gap_days
