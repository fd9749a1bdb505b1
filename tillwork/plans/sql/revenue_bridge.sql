WITH spending AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month, coalesce(sum(total_amount), 0) AS spent,
           month = min(month) OVER (PARTITION BY customer_id) AS is_first
    FROM shop_orders WHERE order_status = 'Delivered' AND order_date <= DATE '2024-07-01' GROUP BY 1, 2
), compared AS (
    SELECT coalesce(later.month, earlier.month + INTERVAL 1 MONTH) AS first_day,
           earlier.spent AS before, later.spent AS after, later.is_first
    FROM spending later
    FULL JOIN spending earlier
        ON later.customer_id IS NOT DISTINCT FROM earlier.customer_id AND later.month = earlier.month + INTERVAL 1 MONTH
), steps AS (
    SELECT strftime(first_day, '%Y-%m') AS month, sum(before) AS opening, sum(after) FILTER (is_first) AS new,
           sum(after) FILTER (before IS NULL AND NOT is_first) AS returned,
           sum(after - before) FILTER (after > before) AS grew, sum(after - before) FILTER (after < before) AS shrank,
           -sum(before) FILTER (after IS NULL) AS lapsed, sum(after) AS closing
    FROM compared WHERE first_day <= DATE '2024-07-01' GROUP BY 1
)
SELECT * REPLACE (if(is_open, NULL, shrank) AS shrank, if(is_open, NULL, lapsed) AS lapsed)
FROM (SELECT month, coalesce(COLUMNS(* EXCLUDE (month)), 0)::DECIMAL(20, 2), month = '2024-07' AS is_open FROM steps)
ORDER BY month
