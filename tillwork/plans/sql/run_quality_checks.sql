FROM {{unexpired_quality_log}}
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM data_quality_log) + row_number() OVER (ORDER BY check_no),
       results.*, TIMESTAMP '2024-07-01 12:00:00'
FROM {{evaluate_checks}} results JOIN {{quality_catalog}} USING (check_name) WHERE issues_found > 0
