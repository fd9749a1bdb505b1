SELECT order_id, customer_id, loyalty_tier, format('${:,.2f}', total_amount) AS original_amount,
       percent AS discount_applied, format('${:,.2f}', discounted) AS final_amount,
       format('${:,.2f}', lifetime_value) AS customer_lifetime_value, 'Discount applied successfully' AS status
FROM {{priced_orders}} SEMI JOIN discount_requests USING (order_id)
