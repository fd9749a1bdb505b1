-- Every stored or new product after its winning edit, still with its stored stamp.
WITH edits AS (
    SELECT DISTINCT ON (product_id) * REPLACE (unit_price::DECIMAL(10, 2) AS unit_price, cost::DECIMAL(10, 2) AS cost)
    FROM product_changes WHERE product_id IS NOT NULL AND product_name IS NOT NULL
    ORDER BY sent_at DESC, change_id DESC
)
SELECT *, 'unchanged' AS action FROM shop_products ANTI JOIN edits USING (product_id)
UNION ALL BY NAME
SELECT e.* EXCLUDE (updated_by), p.last_updated,
       CASE WHEN p.product_id IS NULL THEN 'inserted'
            WHEN (e.product_name, e.category, e.subcategory, e.unit_price, e.cost, e.supplier, e.stock_quantity)
                 IS DISTINCT FROM
                 (p.product_name, p.category, p.subcategory, p.unit_price, p.cost, p.supplier, p.stock_quantity)
            THEN 'updated' ELSE 'unchanged' END AS action
FROM edits e LEFT JOIN shop_products p ON e.product_id = p.product_id
