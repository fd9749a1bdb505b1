-- Every order with what cleanup and reconciliation make of it.
SELECT o.*, coalesce(l.line_count, 0) AS line_count,
       if(l.line_count IS NULL, total_amount, l.lines_total)::DECIMAL(20, 2) AS corrected_amount,
       CASE WHEN customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
            THEN nullif(min(order_id) OVER (PARTITION BY customer_id, order_date, total_amount), order_id)
       END AS kept_order_id,
       coalesce(order_status IN ('Cancelled', 'Failed', 'Refunded') AND order_date < DATE '2024-07-01' - 90, false)
           AS is_dead,
       if(order_status = 'Pending' AND l.line_count IS NULL, 'Incomplete', order_status) AS new_status
FROM shop_orders o
LEFT JOIN (SELECT order_id, count(*) AS line_count, sum(line_total) AS lines_total FROM shop_order_items GROUP BY ALL) l
    USING (order_id)
