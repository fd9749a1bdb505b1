WITH dated AS (FROM shop_orders SEMI JOIN shop_customers USING (customer_id) WHERE order_date IS NOT NULL),
snapshots AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(order_date)), DATE '2024-06-01', INTERVAL 1 MONTH)))
        AS snapshot_date
    FROM dated
),
levels AS (
    SELECT customer_id, snapshot_date, sum(total_amount) AS revenue, snapshot_date - max(order_date) AS idle,
           if(idle <= 30, 'Active', if(idle <= 60, 'Low Risk', if(idle <= 90, 'Medium Risk', 'High Risk')))
               AS churn_risk
    FROM dated JOIN snapshots ON order_date <= snapshot_date GROUP BY 1, 2
)
SELECT snapshot_date, previous_risk, churn_risk, count(*) AS customer_count,
       coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue_to_date
FROM (
    SELECT *, lag(churn_risk, 1, 'New') OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS previous_risk
    FROM levels
)
GROUP BY ALL
