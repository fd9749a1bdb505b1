SELECT product_id, stock_quantity, (sum(quantity) FILTER (order_date > DATE '2024-06-24'))::BIGINT AS recent_units,
       coalesce(sum(quantity) FILTER (order_status = 'Pending'), 0)::BIGINT AS pending_units,
       (7 * available / recent_units)::DECIMAL(38, 8)::DECIMAL(20, 2) AS days_of_cover,
       if(pending_units < available, 0, pending_units - available) AS units_short
FROM shop_order_items
JOIN shop_orders USING (order_id)
JOIN (SELECT *, if(stock_quantity < 0, 0, stock_quantity)::BIGINT AS available FROM shop_products) USING (product_id)
WHERE quantity > 0 GROUP BY product_id, stock_quantity, available HAVING recent_units > 0
