WITH judged AS (
    SELECT m.*, unit_price, round(unit_price::DECIMAL(20, 2) * discount_percent * 0.01, 2) AS discount,
           round(unit_price::DECIMAL(20, 2) * quantity * (100 - discount_percent) * 0.01, 2) AS charge,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order'
                WHEN p.product_id IS NULL THEN 'unknown_product'
                WHEN greatest(abs(discount), abs(charge)) >= 100000000 THEN 'out_of_range' END AS reject_reason
    FROM (SELECT DISTINCT * FROM new_order_items) m
    LEFT JOIN shop_orders o ON m.order_id = o.order_id
    LEFT JOIN shop_products p ON m.product_id = p.product_id
)
SELECT intake_id, reject_reason,
       (SELECT coalesce(max(order_item_id), 0) FROM shop_order_items) + row_number() OVER (ORDER BY intake_id)
           AS order_item_id,
       order_id, product_id, quantity, unit_price,
       discount::DECIMAL(10, 2) AS discount_amount, charge::DECIMAL(10, 2) AS line_total
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT intake_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
