SELECT CASE WHEN total_orders = 0 THEN 'No Orders'
            WHEN total_orders <= 2 THEN 'Low Frequency (1-2)'
            WHEN total_orders <= 4 THEN 'Medium Frequency (3-4)'
            ELSE 'High Frequency (5+)' END AS frequency_bucket,
       count(*) AS customer_count, avg(revenue)::DECIMAL(38, 8)::DECIMAL(20, 2) AS avg_revenue,
       sum(revenue)::DECIMAL(20, 2) AS bucket_total_revenue
FROM {{customer_activity}} GROUP BY 1 ORDER BY 4 DESC NULLS LAST, 1
