SELECT check_name, check_category,
       CASE WHEN check_no = 4 THEN (SELECT count(*) FILTER (order_status = 'Delivered') FROM shop_orders)
            WHEN check_no = 9 THEN (SELECT count(email) FROM shop_customers)
            WHEN check_no = 18 THEN (SELECT count(DISTINCT lower(email)) FROM shop_customers)
            WHEN check_no IN (1, 2) THEN (SELECT count(*) FROM shop_customers)
            WHEN check_no IN (3, 5, 6, 8, 19) THEN (SELECT count(*) FROM shop_products)
            WHEN check_no IN (13, 14, 15) THEN (SELECT count(*) FROM shop_order_items)
            ELSE (SELECT count(*) FROM shop_orders) END AS records_checked,
       coalesce(issues, 0) AS issues_found, severity, issues_found || ' ' || phrase AS issue_details
FROM {{quality_catalog}}
LEFT JOIN (
    SELECT check_name, if(check_name = 'Duplicate Customer Emails', count(DISTINCT lower(email)), count(*)) AS issues
    FROM {{list_quality_offenders}} LEFT JOIN shop_customers ON row_id = customer_id GROUP BY check_name
) USING (check_name)
