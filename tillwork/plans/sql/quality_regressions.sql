WITH logged AS (
    SELECT check_name, issues_found / records_checked AS rate FROM data_quality_log
    WHERE checked_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND checked_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
      AND records_checked <> 0
), present AS (
    SELECT check_name, severity, issues_found, issues_found / nullif(records_checked, 0) AS error_rate
    FROM {{evaluate_checks}}
)
SELECT present.*, count(rate) AS times_logged, avg(rate) AS mean_rate, max(rate) AS worst_rate,
       CASE WHEN issues_found = 0 THEN 'passing' WHEN times_logged = 0 THEN 'new'
            WHEN error_rate > worst_rate THEN 'worse' ELSE 'known' END AS verdict
FROM present LEFT JOIN logged USING (check_name) GROUP BY check_name, severity, issues_found, error_rate
