SELECT order_id, count(*) FILTER (is_repeat) AS repeated_lines,
       coalesce(sum(line_total) FILTER (is_repeat), 0)::DECIMAL(20, 2) AS repeated_total,
       sum(line_total)::DECIMAL(20, 2) AS lines_total, total_amount,
       CASE WHEN repeated_total <> 0 AND total_amount = lines_total THEN 'ordered_twice'
            WHEN repeated_total <> 0 AND total_amount = sum(line_total) FILTER (NOT is_repeat) THEN 'entered_twice'
            ELSE 'unclear' END AS verdict
FROM (
    SELECT *, row_number() OVER same_line > 1 AS is_repeat FROM shop_order_items
    WINDOW same_line AS (PARTITION BY order_id, product_id, quantity, unit_price, discount_amount, line_total)
)
JOIN shop_orders USING (order_id)
GROUP BY order_id, total_amount HAVING repeated_lines > 0
