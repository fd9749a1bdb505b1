SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, format('${:,.2f}', sum(total_amount)) AS total_revenue,
       format('${:,.2f}', round(avg(total_amount)::DECIMAL(38, 10), 2)) AS avg_order_value
FROM shop_orders WHERE order_status = 'Delivered' GROUP BY 1 ORDER BY 1 NULLS FIRST
