SELECT count(*) FILTER (is_top) AS top_customer_count,
       (sum(revenue) FILTER (is_top))::DECIMAL(20, 2) AS top_customers_revenue,
       sum(revenue)::DECIMAL(20, 2) AS total_company_revenue,
       (100 * top_customers_revenue / total_company_revenue)::DECIMAL(38, 10)::DECIMAL(5, 2) AS revenue_percentage,
       (avg(revenue) FILTER (is_top))::DECIMAL(38, 8)::DECIMAL(20, 2) AS avg_revenue_per_top_customer
FROM {{ranked_customers}}
