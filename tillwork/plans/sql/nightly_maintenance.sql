WITH tidied AS {{tidied_orders}}
FROM (
    WITH shop_orders AS (FROM tidied)
    SELECT order_id, customer_id, order_date, ship_date, ship_mode, order_status,
           if(requested, discounted, total_amount)::DECIMAL(20, 2) AS total_amount,
           if(requested, percent, discount_percent) AS discount_percent
    FROM {{priced_orders}}
    LEFT JOIN (SELECT DISTINCT order_id, true AS requested FROM discount_requests) USING (order_id)
)
