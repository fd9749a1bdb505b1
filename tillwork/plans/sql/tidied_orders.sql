-- The orders table after cleanup and standardization.
SELECT order_id, customer_id, order_date, ship_date, ship_mode, order_status,
       corrected_amount AS total_amount, discount_percent
FROM {{remaining_orders}}
