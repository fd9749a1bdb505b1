FROM {{customer_revenue_summary}} ORDER BY total_revenue DESC NULLS LAST, customer_id LIMIT 20
