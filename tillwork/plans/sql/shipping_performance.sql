SELECT strftime(order_date, '%Y-%m') AS month, ship_mode, count(*) AS order_count,
       count(*) - count(days) AS unusable_ship_dates, avg(days)::DECIMAL(38, 10)::DECIMAL(20, 2) AS avg_days,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_days,
       list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_days, max(days) AS max_days
FROM (
    SELECT *, if(ship_date BETWEEN order_date AND DATE '2024-07-01', ship_date - order_date, NULL)::INT AS days
    FROM shop_orders
)
WHERE order_status = 'Delivered' AND order_date IS NOT NULL GROUP BY 1, 2
