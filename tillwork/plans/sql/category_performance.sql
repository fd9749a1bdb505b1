SELECT category, count(DISTINCT product_id) AS product_count, count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS units_sold, format('${:,.2f}', sum(line_total)) AS total_revenue,
       format('${:,.2f}', round(avg(line_total)::DECIMAL(38, 10), 2)) AS avg_revenue_per_order
FROM shop_order_items JOIN shop_products USING (product_id)
GROUP BY 1 ORDER BY sum(line_total) DESC NULLS LAST, 1 NULLS FIRST
