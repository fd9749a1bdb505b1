SELECT check_name, severity, table_name, row_id
FROM (
    SELECT 'shop_customers' AS table_name, customer_id AS row_id, unnest([
        if(coalesce(email, '') = '', 1, NULL),
        if(coalesce(phone, '') = '', 2, NULL),
        if(email <> '' AND NOT regexp_matches(email, '(?s)@.*[.]'), 9, NULL),
        if(email <> '' AND count(*) OVER (PARTITION BY lower(email)) > 1, 18, NULL)
    ]) AS check_no FROM shop_customers
    UNION ALL
    SELECT 'shop_products', product_id, unnest([
        if(coalesce(category, '') = '', 3, NULL),
        if(least(unit_price, cost) < 0, 5, NULL),
        if(cost > unit_price, 6, NULL),
        if(stock_quantity < 0, 8, NULL),
        if(stock_quantity = 0 AND product_id IN (
            SELECT product_id FROM shop_order_items JOIN shop_orders USING (order_id)
            WHERE order_date > DATE '2024-06-24'
        ), 19, NULL)
    ]) FROM shop_products
    UNION ALL
    SELECT 'shop_orders', order_id, unnest([
        if(order_status = 'Delivered' AND coalesce(ship_date > DATE '2024-07-01', true), 4, NULL),
        if(ship_date < order_date, 7, NULL),
        if(discount_percent > 30, 10, NULL),
        if(chargeable AND total_amount <= 0, 11, NULL),
        if(order_status NOT IN ('Cancelled', 'Incomplete')
           AND NOT EXISTS (FROM shop_order_items l WHERE l.order_id = o.order_id), 12, NULL),
        if(NOT EXISTS (FROM shop_customers c WHERE c.customer_id = o.customer_id), 16, NULL),
        if(chargeable AND total_amount > 10 * round((avg(total_amount) OVER ())::DECIMAL(38, 10), 2), 17, NULL)
    ]) FROM (SELECT *, order_status NOT IN ('Cancelled', 'Refunded') AS chargeable FROM shop_orders) o
    UNION ALL
    SELECT 'shop_order_items', order_item_id, unnest([
        if(quantity > 100, 13, NULL),
        if(NOT EXISTS (FROM shop_orders o WHERE o.order_id = l.order_id), 14, NULL),
        if(NOT EXISTS (FROM shop_products p WHERE p.product_id = l.product_id), 15, NULL)
    ]) FROM shop_order_items l
)
JOIN {{quality_catalog}} USING (check_no)
