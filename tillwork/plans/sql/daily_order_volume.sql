WITH daily AS (
    SELECT order_date, count(order_id) AS order_count
    FROM (SELECT unnest(range(min(order_date), DATE '2024-07-01', INTERVAL 1 DAY))::DATE AS order_date FROM shop_orders)
    LEFT JOIN shop_orders USING (order_date) GROUP BY order_date
)
SELECT shown.order_date, shown.order_count, median(earlier.order_count) AS usual_count,
       CASE WHEN coalesce(usual_count, 0) = 0 THEN NULL
            WHEN abs(shown.order_count - usual_count) <= greatest(usual_count / 4, 4 * sqrt(usual_count)) THEN 'usual'
            WHEN shown.order_count < usual_count THEN 'low' ELSE 'high' END AS verdict
FROM daily shown LEFT JOIN daily earlier ON shown.order_date - earlier.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY 1, 2 ORDER BY 1 DESC
