SELECT category, count(*) AS stale_products, avg(days_since_update)::DECIMAL(38, 10)::DECIMAL(14, 4) AS avg_days_stale,
       max(days_since_update) AS max_days_stale
FROM {{detect_stale_pricing}} GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
