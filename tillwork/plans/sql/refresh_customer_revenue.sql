SELECT customer_id, count(*) AS orders_before, sum(total_amount)::DECIMAL(20, 2) AS revenue_before,
       count(*) FILTER (stays) AS total_orders, (sum(total_amount) FILTER (stays))::DECIMAL(20, 2) AS total_revenue,
       max(order_date) FILTER (stays) AS last_order_date
FROM (SELECT *, kept_order_id IS NULL AND NOT is_dead AS stays FROM {{judged_orders}})
SEMI JOIN shop_customers USING (customer_id)
GROUP BY customer_id HAVING NOT bool_and(stays)
