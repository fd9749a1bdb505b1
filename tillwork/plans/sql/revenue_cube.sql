SELECT grouping(order_month, customer_segment, category)::INT AS rollup_level,
       order_month AS month, customer_segment, category, count(*) AS line_count,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS units_sold, sum(line_total)::DECIMAL(20, 2) AS total_revenue
FROM {{write_order_line_facts}} WHERE order_status = 'Delivered'
GROUP BY CUBE (order_month, customer_segment, category) HAVING count(*) > 0
