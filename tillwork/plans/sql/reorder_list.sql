WITH wanted AS (
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE quantity > 0 AND order_status IN ('Delivered', 'Pending')
), daily AS (
    SELECT product_id, order_date, coalesce(sum(quantity), 0) AS units
    FROM (SELECT product_id, DATE '2024-07-01' - unnest(range(1, 91))::INT AS order_date FROM shop_products)
    LEFT JOIN wanted USING (product_id, order_date) GROUP BY ALL
), demand AS (
    SELECT product_id, sum(units)::BIGINT AS recent_units, stddev_samp(units) AS deviation FROM daily GROUP BY ALL
)
SELECT product_id, supplier, recent_units, (greatest(stock_quantity, 0) - coalesce(claimed, 0))::BIGINT AS free_units,
       ceil(1.6448536269514722 * deviation * sqrt(14))::BIGINT AS safety_stock,
       ceil(recent_units * 14 / 90)::BIGINT + safety_stock AS reorder_point,
       reorder_point - free_units + ceil(recent_units * 30 / 90)::BIGINT AS units_to_order,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM wanted
        WHERE wanted.product_id = shop_products.product_id AND quantity > 100
          AND (order_status = 'Pending' OR DATE '2024-07-01' - order_date BETWEEN 1 AND 90)) AS doubtful_units
FROM shop_products
JOIN demand USING (product_id)
LEFT JOIN (SELECT product_id, sum(quantity) AS claimed FROM wanted WHERE order_status = 'Pending' GROUP BY ALL)
    USING (product_id)
WHERE stock_quantity IS NOT NULL AND free_units < reorder_point
