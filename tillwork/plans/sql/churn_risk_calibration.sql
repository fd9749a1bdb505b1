WITH spells AS (
    SELECT customer_segment, lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS ended_on,
           coalesce(ended_on, DATE '2024-07-01') - order_date AS days
    FROM (SELECT DISTINCT customer_id, order_date FROM shop_orders WHERE order_date <= DATE '2024-07-01')
    JOIN shop_customers USING (customer_id)
), idle AS (
    SELECT customer_segment, day, count(*) AS watched, avg((day < days OR ended_on IS NULL)::INT) AS stayed_away
    FROM (SELECT *, unnest(range(1, days + 1)) AS day FROM spells) GROUP BY ALL
), levels (churn_risk, idle_days) AS (
    VALUES ('Active', 0), ('Low Risk', 30), ('Medium Risk', 60), ('High Risk', 90)
)
SELECT customer_segment, churn_risk, idle_days, max(watched) AS spells_seen,
       1 - product(stayed_away) AS return_probability
FROM idle JOIN levels ON day BETWEEN idle_days + 1 AND idle_days + 90
GROUP BY ALL ORDER BY customer_segment NULLS FIRST, idle_days
