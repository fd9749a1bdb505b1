SELECT checked_at::DATE AS check_date, check_category, count(*) AS total_checks,
       sum(issues_found)::BIGINT AS total_issues,
       avg(issues_found)::DECIMAL(38, 9)::DECIMAL(24, 4) AS avg_issues_per_check
FROM data_quality_log WHERE check_date >= '2024-06-01' GROUP BY ALL ORDER BY 1 DESC, 2 NULLS FIRST
