WITH customers AS (
    SELECT customer_id,
           CASE WHEN too_long THEN 'too_long'
                WHEN email IS NOT NULL
                 AND customer_id > min(customer_id) FILTER (NOT too_long) OVER (PARTITION BY lower(email))
                     THEN 'duplicate_email' END AS reason
    FROM (
        SELECT *, greatest(length(customer_name) - 100, length(email) - 100, length(phone) - 20,
                           length(customer_segment) - 50, length(city) - 50, length(state) - 50,
                           length(loyalty_tier) - 20) > 0 AS too_long
        FROM shop_customers
    )
), products AS (
    SELECT product_id,
           if(greatest(length(product_name) - 150, length(category) - 50, length(subcategory) - 50,
                       length(supplier) - 100) > 0, 'too_long', NULL) AS reason
    FROM shop_products
), orders AS (
    SELECT order_id, c.reason IS NOT NULL AS parent_rejected,
           CASE WHEN greatest(length(ship_mode), length(order_status)) > 50 THEN 'too_long'
                WHEN c.reason IS NOT NULL OR o.customer_id IS DISTINCT FROM c.customer_id
                     THEN 'unknown_customer' END AS reason
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
), lines AS (
    SELECT order_item_id,
           CASE WHEN o.reason IS NOT NULL OR l.order_id IS DISTINCT FROM o.order_id THEN 'unknown_order'
                WHEN p.reason IS NOT NULL OR l.product_id IS DISTINCT FROM p.product_id
                     THEN 'unknown_product' END AS own_reason,
           if(own_reason = 'unknown_order', o.reason, p.reason) IS NOT NULL AS parent_rejected
    FROM shop_order_items l
    LEFT JOIN orders o ON l.order_id = o.order_id LEFT JOIN products p ON l.product_id = p.product_id
), prices AS (
    SELECT price_id, p.reason IS NOT NULL AS parent_rejected,
           CASE WHEN length(updated_by) > 50 THEN 'too_long'
                WHEN p.reason IS NOT NULL OR h.product_id IS DISTINCT FROM p.product_id
                     THEN 'unknown_product' END AS reason
    FROM pricing_history h LEFT JOIN products p ON h.product_id = p.product_id
)
SELECT * REPLACE (parent_rejected AND reject_reason <> 'too_long' AS parent_rejected)
FROM (
    SELECT 'shop_customers' AS table_name, customer_id AS row_id, reason AS reject_reason, false AS parent_rejected
    FROM customers
    UNION ALL SELECT 'shop_products', product_id, reason, false FROM products
    UNION ALL SELECT 'shop_orders', order_id, reason, parent_rejected FROM orders
    UNION ALL SELECT 'shop_order_items', order_item_id, own_reason, parent_rejected FROM lines
    UNION ALL SELECT 'pricing_history', price_id, reason, parent_rejected FROM prices
)
WHERE reject_reason IS NOT NULL
