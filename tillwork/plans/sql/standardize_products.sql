SELECT tidy.* REPLACE (
           if(tidy IS DISTINCT FROM stored, TIMESTAMP '2024-07-01 12:00:00', stored.last_updated::TIMESTAMP)
               AS last_updated),
       tidy IS DISTINCT FROM stored AS changed
FROM (
    SELECT * REPLACE (
        if(product_name[1] BETWEEN 'a' AND 'z', upper(product_name[1]) || product_name[2:], product_name)
            AS product_name,
        trim(upper(category[1]) || lower(category[2:]), ' ') AS category,
        if(category IS NULL, subcategory, trim(upper(subcategory[1]) || lower(subcategory[2:]), ' ')) AS subcategory,
        trim(supplier, ' ') AS supplier)
    FROM shop_products
) tidy
JOIN shop_products stored USING (product_id)
