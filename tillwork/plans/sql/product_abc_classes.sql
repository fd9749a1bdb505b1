SELECT product_id, revenue AS total_revenue, row_number() OVER ranking AS revenue_rank,
       (sum(revenue) OVER ranking)::DECIMAL(20, 2) AS cumulative_revenue,
       (100 * cumulative_revenue / sum(revenue) OVER ())::DECIMAL(38, 12)::DECIMAL(5, 2) AS cumulative_pct,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM {{product_sales}} WHERE revenue > 0 WINDOW ranking AS (ORDER BY revenue DESC, product_id)
