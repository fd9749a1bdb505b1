SELECT order_item_id, order_id, l.product_id, order_date, unit_price AS charged_price, price AS list_price, price_id,
       ((unit_price - price) * quantity::BIGINT)::DECIMAL(22, 2) AS overcharge
FROM shop_order_items l
JOIN shop_orders USING (order_id)
JOIN {{price_periods}} p
    ON l.product_id = p.product_id AND order_date BETWEEN valid_from AND coalesce(valid_to, order_date)
WHERE unit_price <> price
