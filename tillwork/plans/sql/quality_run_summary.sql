SELECT 'Data Quality Check Complete' AS status, count(*) AS total_issues_found,
       TIMESTAMP '2024-07-01 12:00:00' AS completed_at
FROM {{latest_quality_report}}
