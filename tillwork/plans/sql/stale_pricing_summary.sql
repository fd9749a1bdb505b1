SELECT 'Stale Pricing Detection Complete' AS status, count(*) AS products_flagged,
       TIMESTAMP '2024-07-01 12:00:00' AS report_generated_at
FROM {{detect_stale_pricing}}
