SELECT table_name, row_id, edit[1] AS step, edit[2] AS column_name, edit[3] AS old_value, edit[4] AS new_value
FROM (
    SELECT 'shop_customers' AS table_name, customer_id AS row_id, unnest([
        ['names', 'customer_name', stored.customer_name, tidy.customer_name],
        ['emails', 'email', stored.email, tidy.email],
        ['phones', 'phone', stored.phone, tidy.phone],
        ['states', 'state', stored.state, tidy.state],
        ['cities', 'city', stored.city, tidy.city]
    ]) AS edit
    FROM shop_customers stored JOIN {{standardize_customers}} tidy USING (customer_id)
    UNION ALL
    SELECT 'shop_products', product_id, unnest([
        ['product_names', 'product_name', stored.product_name, tidy.product_name],
        ['categories', 'category', stored.category, tidy.category],
        ['categories', 'subcategory', stored.subcategory, tidy.subcategory],
        ['suppliers', 'supplier', stored.supplier, tidy.supplier]
    ])
    FROM shop_products stored JOIN {{standardize_products}} tidy USING (product_id)
)
WHERE old_value IS DISTINCT FROM new_value
