SELECT price_id, h.product_id, effective_date, old_price, new_price,
       coalesce(sum(quantity) FILTER (order_date < effective_date), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (order_date >= effective_date), 0)::BIGINT AS units_after,
       coalesce(sum(line_total) FILTER (order_date < effective_date), 0)::DECIMAL(20, 2) AS revenue_before,
       coalesce(sum(line_total) FILTER (order_date >= effective_date), 0)::DECIMAL(20, 2) AS revenue_after
FROM pricing_history h
LEFT JOIN (FROM shop_order_items JOIN shop_orders USING (order_id) WHERE order_status = 'Delivered') l
    ON l.product_id = h.product_id AND order_date BETWEEN effective_date - 30 AND effective_date + 29
WHERE h.product_id IS NOT NULL AND effective_date IS NOT NULL AND old_price <> new_price
GROUP BY ALL
