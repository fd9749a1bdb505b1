SELECT CASE WHEN discount_percent IS NULL OR discount_percent > 15 THEN '16%+'
            WHEN discount_percent > 10 THEN '11-15%'
            WHEN discount_percent > 5 THEN '6-10%'
            ELSE if(discount_percent = 0, 'No Discount', '1-5%') END AS discount_range,
       count(*) AS order_count, format('${:,.2f}', round(avg(total_amount)::DECIMAL(38, 10), 2)) AS avg_order_value,
       format('${:,.2f}', sum(total_amount)) AS total_revenue
FROM shop_orders WHERE order_status = 'Delivered' GROUP BY 1 ORDER BY avg(total_amount) DESC NULLS LAST, 1
