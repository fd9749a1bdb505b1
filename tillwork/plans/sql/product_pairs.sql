WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS reach
    FROM (SELECT DISTINCT order_id, product_id FROM shop_order_items)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id, b.product_id AS companion_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS companion_rank,
       count(*) AS orders_together, count(*) / a.reach AS confidence,
       confidence * (SELECT count(DISTINCT order_id) FROM items) / b.reach AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.reach, b.reach HAVING count(*) >= 2 QUALIFY companion_rank <= 5
