SELECT product_id, s.product_name, s.category, stock_quantity, times_ordered, days_since_update,
       (stock_quantity::BIGINT * cost)::DECIMAL(20, 2) AS stock_value,
       row_number() OVER (PARTITION BY s.category ORDER BY stock_value DESC NULLS LAST, product_id) AS category_rank
FROM {{product_sales}} s JOIN {{detect_stale_pricing}} USING (product_id)
WHERE stock_quantity > 0 AND times_ordered <= 7
