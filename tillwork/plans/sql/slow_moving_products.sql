SELECT product_id, product_name, category, stock_quantity, times_ordered, coalesce(units, 0) AS units_sold,
       format('${:,.2f}', coalesce(revenue, 0)) AS total_revenue,
       if(times_ordered > 3, 'Slow', if(times_ordered > 0, 'Very Slow', 'No Sales')) AS movement_status
FROM {{product_sales}} WHERE times_ordered <= 7 ORDER BY times_ordered, stock_quantity DESC NULLS LAST, product_id
