SELECT order_id, string_agg(check_name, ',' ORDER BY check_no) AS failed_checks, total_amount, line_count
FROM {{list_quality_offenders}}
JOIN {{quality_catalog}} USING (check_name, severity)
JOIN {{judged_orders}} ON order_id = row_id
WHERE table_name = 'shop_orders' AND severity = 'Critical' GROUP BY ALL
