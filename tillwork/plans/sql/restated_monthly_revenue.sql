SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS reported_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS reported_revenue,
       count(kept_order_id) AS duplicate_orders,
       coalesce(sum(total_amount) FILTER (kept_order_id IS NOT NULL), 0)::DECIMAL(20, 2) AS duplicate_revenue,
       coalesce(sum(corrected_amount) FILTER (kept_order_id IS NULL), 0)::DECIMAL(20, 2) AS restated_revenue,
       (100 * (reported_revenue - restated_revenue) / nullif(restated_revenue, 0))::DECIMAL(38, 10)::DECIMAL(20, 2)
           AS error_pct
FROM {{judged_orders}} WHERE order_status = 'Delivered' GROUP BY 1
