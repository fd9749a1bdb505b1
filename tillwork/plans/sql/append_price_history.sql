SELECT change_id,
       (SELECT coalesce(max(price_id), 0) FROM pricing_history) + row_number() OVER (ORDER BY sent_at, change_id)
           AS price_id,
       product_id, old_price, new_price, sent_at::DATE AS effective_date, updated_by
FROM (
    SELECT c.*, c.unit_price::DECIMAL(10, 2) AS new_price,
           lag(new_price, 1, p.unit_price) OVER (PARTITION BY product_id ORDER BY sent_at, change_id) AS old_price
    FROM (SELECT DISTINCT * FROM product_changes WHERE product_id IS NOT NULL AND product_name IS NOT NULL) c
    LEFT JOIN shop_products p USING (product_id)
)
WHERE old_price IS DISTINCT FROM new_price
