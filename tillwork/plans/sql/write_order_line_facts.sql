SELECT order_item_id, order_id, product_id, customer_id, order_date, strftime(order_date, '%Y-%m') AS order_month,
       order_status, customer_segment, loyalty_tier, category, quantity, line_total,
       (line_total - quantity::BIGINT * cost)::DECIMAL(22, 2) AS line_profit
FROM shop_order_items
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_products USING (product_id)
