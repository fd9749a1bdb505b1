SELECT customer_id, master_id, count(*) OVER person AS group_size,
       (sum(total_orders) OVER person)::BIGINT AS group_orders,
       (sum(revenue) OVER person)::DECIMAL(20, 2) AS group_revenue
FROM {{customer_masters}} JOIN {{customer_activity}} USING (customer_id)
WINDOW person AS (PARTITION BY master_id)
