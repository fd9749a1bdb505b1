SELECT * EXCLUDE (log_id, issue_details, checked_at),
       (100 * issues_found / nullif(records_checked, 0))::DECIMAL(38, 10)::DECIMAL(20, 2) AS error_rate_pct,
       issue_details, checked_at::TIMESTAMP AS checked_at
FROM data_quality_log WHERE checked_at::DATE = '2024-07-01'
ORDER BY list_position(['Critical', 'High', 'Medium', 'Low'], severity) NULLS FIRST,
         issues_found DESC NULLS LAST, log_id
