WITH sales AS (
    SELECT product_id, count(*) AS settled, count(*) FILTER (order_status = 'Refunded') AS refunded,
           sum(line_total) FILTER (order_status = 'Delivered') AS revenue,
           (sum(quantity) FILTER (order_status = 'Delivered' AND line_total IS NOT NULL))::BIGINT AS units
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE order_status IN ('Delivered', 'Refunded') GROUP BY product_id
), supplied AS (
    SELECT * REPLACE (nullif(trim(supplier, ' ' || chr(9)), '') AS supplier), revenue - units * cost AS profit
    FROM shop_products LEFT JOIN sales USING (product_id)
)
SELECT supplier, count(*) AS product_count, count(*) FILTER (stock_quantity <= 0) AS sold_out_products,
       count(*) FILTER (cost > unit_price) AS unprofitable_products,
       coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS delivered_revenue,
       (100 * sum(profit) / nullif(sum(revenue) FILTER (profit IS NOT NULL), 0))::DECIMAL(38, 10)::DECIMAL(20, 2)
           AS margin_pct,
       (100 * sum(refunded) / sum(settled))::DECIMAL(38, 10)::DECIMAL(5, 2) AS refund_rate_pct
FROM supplied GROUP BY supplier ORDER BY delivered_revenue DESC, supplier NULLS FIRST
