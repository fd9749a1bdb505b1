WITH claims AS (
    SELECT order_id, order_date, quantity,
           coalesce(stock_quantity, 0)::BIGINT + quantity - sum(quantity) OVER (
               PARTITION BY product_id ORDER BY order_date NULLS LAST, order_id, order_item_id
           ) AS stock_left,
           least(greatest(stock_left, 0), quantity) AS granted
    FROM shop_order_items JOIN shop_orders USING (order_id) LEFT JOIN shop_products USING (product_id)
    WHERE order_status = 'Pending' AND quantity > 0
)
SELECT order_id, order_date, count(*) AS line_count, count(*) FILTER (granted < quantity) AS lines_short,
       sum(quantity)::BIGINT AS units_wanted, sum(granted)::BIGINT AS units_allocated,
       CASE WHEN lines_short = 0 THEN 'ready' WHEN units_allocated = 0 THEN 'waiting' ELSE 'partial' END AS readiness
FROM claims GROUP BY order_id, order_date
