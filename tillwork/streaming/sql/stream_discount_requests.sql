SELECT order_id, count(DISTINCT request_id) AS request_count, min(sent_at)::TIMESTAMP AS first_requested_at,
       total_amount AS original_amount, percent AS discount_applied, discounted::DECIMAL(10, 2) AS final_amount
FROM {{priced_orders}} JOIN discount_requests USING (order_id) GROUP BY ALL
