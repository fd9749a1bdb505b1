SELECT 'Database Setup Complete!' AS status,
       (SELECT count(*) FROM shop_customers) AS total_customers,
       (SELECT count(*) FROM shop_products) AS total_products,
       count(*) AS total_orders,
       (SELECT count(*) FROM shop_order_items) AS total_order_items,
       (SELECT count(*) FROM pricing_history) AS total_price_changes,
       format('${:,.2f}', sum(total_amount)) AS total_revenue
FROM shop_orders
