SELECT report_no, report_name, len(revenues)::BIGINT AS row_count,
       list_sum([translate(shown, '$,', '')::DECIMAL(20, 2) FOR shown IN revenues])::DECIMAL(20, 2) AS revenue_total
FROM (VALUES
    (1, 'customer_revenue_summary', ARRAY(SELECT total_revenue::VARCHAR FROM {{customer_revenue_summary}})),
    (2, 'top_customers', ARRAY(SELECT total_revenue::VARCHAR FROM {{top_customers}})),
    (3, 'revenue_concentration', ARRAY(SELECT NULL::VARCHAR FROM {{revenue_concentration}})),
    (4, 'top_percent_customers', ARRAY(SELECT total_revenue FROM {{top_percent_customers}})),
    (5, 'revenue_by_segment', ARRAY(SELECT total_revenue FROM {{revenue_by_segment}})),
    (6, 'revenue_by_loyalty_tier', ARRAY(SELECT total_revenue FROM {{revenue_by_loyalty_tier}})),
    (7, 'top_products', ARRAY(SELECT total_revenue FROM {{top_products}})),
    (8, 'category_performance', ARRAY(SELECT total_revenue FROM {{category_performance}})),
    (9, 'slow_moving_products', ARRAY(SELECT total_revenue FROM {{slow_moving_products}})),
    (10, 'purchase_frequency', ARRAY(SELECT NULL::VARCHAR FROM {{purchase_frequency}})),
    (11, 'churn_risk', ARRAY(SELECT total_revenue FROM {{churn_risk}})),
    (12, 'monthly_revenue', ARRAY(SELECT total_revenue FROM {{monthly_revenue}})),
    (13, 'discount_effectiveness', ARRAY(SELECT total_revenue FROM {{discount_effectiveness}})),
    (14, 'executive_summary', ARRAY(SELECT NULL::VARCHAR FROM {{executive_summary}}))
) AS reports(report_no, report_name, revenues)
