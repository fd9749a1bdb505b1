SELECT severity, count(*) AS issue_count,
       string_agg(DISTINCT check_category, ',' ORDER BY check_category) AS affected_areas,
       (sum(count(*)) OVER ())::BIGINT AS total_issues_found
FROM {{latest_quality_report}}
GROUP BY 1 ORDER BY list_position(['Critical', 'High', 'Medium', 'Low'], severity) NULLS FIRST, 1 NULLS FIRST
