SELECT order_id, customer_id, order_date, order_status, total_amount, duplicates_dropped
FROM shop_orders
JOIN (
    SELECT coalesce(kept_order_id, order_id) AS order_id, count(kept_order_id) AS duplicates_dropped
    FROM {{judged_orders}} GROUP BY 1
) USING (order_id)
