SELECT product_id, product_name, category, subcategory, times_ordered, units AS units_sold,
       format('${:,.2f}', revenue) AS total_revenue, format('${:,.2f}', mean_line) AS avg_revenue_per_order,
       (100 * (revenue - units * cost) / nullif(revenue, 0))::DECIMAL(38, 10)::DECIMAL(20, 2) AS profit_margin_pct
FROM {{product_sales}} WHERE line_count > 0 ORDER BY revenue DESC NULLS LAST, product_id LIMIT 15
