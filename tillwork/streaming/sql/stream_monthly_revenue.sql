SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
       avg(total_amount)::DECIMAL(38, 10)::DECIMAL(10, 2) AS avg_order_value
FROM shop_orders WHERE order_status = 'Delivered' GROUP BY 1
