WITH texts AS (
    SELECT 'shop_customers' AS table_name, customer_id AS row_id, name, value
    FROM (UNPIVOT shop_customers ON customer_name, email, phone, customer_segment, city, state, loyalty_tier)
    UNION ALL SELECT 'shop_products', product_id, name, value
    FROM (UNPIVOT shop_products ON product_name, category, subcategory, supplier)
    UNION ALL SELECT 'shop_orders', order_id, name, value FROM (UNPIVOT shop_orders ON ship_mode, order_status)
    UNION ALL SELECT 'pricing_history', price_id, 'updated_by', updated_by FROM pricing_history
    UNION ALL SELECT 'data_quality_log', log_id, name, value
    FROM (UNPIVOT data_quality_log ON check_name, check_category, severity)
)
SELECT table_name, row_id, 'length' AS rule, name AS column_name FROM texts
WHERE length(value) > CASE WHEN name = 'product_name' THEN 150
                           WHEN name IN ('customer_name', 'email', 'supplier', 'check_name') THEN 100
                           WHEN name IN ('phone', 'loyalty_tier', 'severity') THEN 20 ELSE 50 END
UNION ALL SELECT 'shop_customers', customer_id, 'unique', 'email'
FROM shop_customers WHERE email IS NOT NULL QUALIFY count(*) OVER (PARTITION BY lower(email)) > 1
UNION ALL SELECT 'shop_orders', order_id, 'foreign_key', 'customer_id'
FROM shop_orders ANTI JOIN shop_customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL SELECT 'shop_order_items', order_item_id, 'foreign_key', 'order_id'
FROM shop_order_items ANTI JOIN shop_orders USING (order_id) WHERE order_id IS NOT NULL
UNION ALL SELECT 'shop_order_items', order_item_id, 'foreign_key', 'product_id'
FROM shop_order_items ANTI JOIN shop_products USING (product_id) WHERE product_id IS NOT NULL
UNION ALL SELECT 'pricing_history', price_id, 'foreign_key', 'product_id'
FROM pricing_history ANTI JOIN shop_products USING (product_id) WHERE product_id IS NOT NULL
