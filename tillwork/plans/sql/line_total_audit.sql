SELECT order_item_id, order_id, product_id, line_total,
       round(price * quantity * (100 - discount_percent) * 0.01, 2)::DECIMAL(22, 2) AS expected_total,
       (line_total - expected_total)::DECIMAL(22, 2) AS overcharge,
       CASE WHEN line_total IS NULL THEN 'total_missing'
            WHEN line_total = price * quantity THEN 'discount_not_applied'
            WHEN line_total = (price - round(price * discount_percent * 0.01, 2)) * quantity THEN 'rounded_per_unit'
            WHEN line_total = round(price * (100 - discount_percent) * 0.01, 2) THEN 'quantity_ignored'
            WHEN abs(line_total - (price - discount_amount) * quantity) <= 0.005 * (abs(quantity::BIGINT) + 1)
                THEN 'other_discount'
            ELSE 'unexplained' END AS cause
FROM (SELECT *, unit_price::DECIMAL(20, 2) AS price FROM shop_order_items) JOIN shop_orders USING (order_id)
WHERE expected_total IS NOT NULL AND line_total IS DISTINCT FROM expected_total
