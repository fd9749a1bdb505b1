SELECT product_id, product_name, category, unit_price AS current_price,
       coalesce(changed_on, DATE '2023-01-01') AS last_price_update,
       (DATE '2024-07-01' - last_price_update)::INT AS days_since_update,
       if(days_since_update > 365, 'Critical - Review immediately', 'High - Review this month') AS recommended_action
FROM shop_products
LEFT JOIN (SELECT product_id, max(effective_date) AS changed_on FROM pricing_history GROUP BY ALL) USING (product_id)
WHERE days_since_update > 180 ORDER BY last_price_update, product_id
