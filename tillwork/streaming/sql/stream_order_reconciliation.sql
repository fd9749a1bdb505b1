SELECT coalesce(o.order_id, l.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'orphaned_lines'
            WHEN l.order_id IS NULL THEN if(order_status NOT IN ('Cancelled', 'Incomplete'), 'missing_items', NULL)
            WHEN total_amount IS DISTINCT FROM lines_total THEN 'amount_mismatch' END AS finding,
       total_amount, coalesce(lines, 0) AS line_count, lines_total
FROM shop_orders o
FULL JOIN (
    SELECT order_id, count(*) AS lines, sum(line_total)::DECIMAL(20, 2) AS lines_total
    FROM shop_order_items WHERE order_id IS NOT NULL GROUP BY 1
) l ON o.order_id = l.order_id
WHERE finding IS NOT NULL
