-- Every stored product with the totals of its lines.
SELECT p.*, s.line_count, coalesce(s.orders, 0) AS times_ordered, s.units, s.revenue, s.mean_line
FROM shop_products p
LEFT JOIN (
    SELECT product_id, count(*) AS line_count, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
           sum(line_total)::DECIMAL(20, 2) AS revenue, round(avg(line_total)::DECIMAL(38, 10), 2) AS mean_line
    FROM shop_order_items GROUP BY ALL
) s USING (product_id)
