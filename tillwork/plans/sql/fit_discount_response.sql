SELECT category, count(*) AS line_count,
       if(bool_or(varies), regr_slope(quantity - usual_quantity, discount - usual_discount), NULL) AS units_per_point,
       avg(quantity) AS mean_quantity, avg(discount) AS mean_discount
FROM (
    SELECT *, avg(quantity) OVER cell AS usual_quantity, avg(discount) OVER cell AS usual_discount,
           min(discount) OVER cell < max(discount) OVER cell AS varies
    FROM (
        SELECT nullif(lower(trim(category, ' ')), '') AS category, customer_segment, quantity,
               discount_percent AS discount
        FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
        LEFT JOIN shop_customers USING (customer_id)
        WHERE quantity BETWEEN 1 AND 100 AND order_status = 'Delivered' AND discount_percent BETWEEN 0 AND 30
    )
    WINDOW cell AS (PARTITION BY category, customer_segment)
)
GROUP BY category
