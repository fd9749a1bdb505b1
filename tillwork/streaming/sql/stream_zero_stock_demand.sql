SELECT product_id, sent_at::DATE + later::INT AS window_end, count(*) AS line_count,
       sum(quantity)::BIGINT AS units_wanted, max(sent_at)::TIMESTAMP AS last_sent_at
FROM (SELECT DISTINCT *, unnest(range(7)) AS later FROM new_order_items)
JOIN shop_products USING (product_id)
WHERE stock_quantity = 0 GROUP BY 1, 2
