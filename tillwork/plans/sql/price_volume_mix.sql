WITH sold AS (
    SELECT product_id, (DATE '2024-07-01' - order_date) // 364 AS years_ago, sum(quantity) AS units,
           sum((unit_price * 100)::BIGINT * quantity) AS gross, sum((line_total * 100)::BIGINT) AS net
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE order_status = 'Delivered' AND quantity > 0 AND unit_price IS NOT NULL AND line_total IS NOT NULL
      AND (DATE '2024-07-01' - order_date) % 364 BETWEEN 1 AND 91
    GROUP BY ALL
), steps AS (
    SELECT nullif(lower(trim(category, ' ')), '') AS category, old.net AS opening,
           if(old.net IS NULL, new.net, 0) AS gained, if(new.net IS NULL, -old.net, 0) AS lost,
           old.net * new.units // old.units - old.net AS volume,
           new.gross - old.gross * new.units // old.units AS price,
           new.net - old.net - volume - price AS discount, new.net AS closing
    FROM (FROM sold WHERE years_ago = 1) old
    FULL JOIN (FROM sold WHERE years_ago = 0) new ON old.product_id IS NOT DISTINCT FROM new.product_id
    LEFT JOIN shop_products p ON p.product_id = coalesce(old.product_id, new.product_id)
)
FROM (
    SELECT category, (coalesce(sum(COLUMNS(* EXCLUDE (category))), 0)::BIGINT * 0.01)::DECIMAL(20, 2)
    FROM steps GROUP BY category
)
ORDER BY closing DESC, category NULLS FIRST
