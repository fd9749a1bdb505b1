SELECT cohort_month, datediff('month', registration_date, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       (100 * active_customers / cohort_size)::DECIMAL(38, 10)::DECIMAL(5, 2) AS retention_pct,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue
FROM (
    SELECT *, strftime(registration_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM shop_customers
)
JOIN shop_orders USING (customer_id)
WHERE order_status = 'Delivered' AND months_since >= 0 GROUP BY 1, 2, 3
