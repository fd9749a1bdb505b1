WITH delivered AS (FROM shop_orders WHERE order_status = 'Delivered'), top AS {{revenue_concentration}}
FROM (VALUES
    (1, 'EXECUTIVE SUMMARY', '', ''),
    (2, repeat('=', 18), '', ''),
    (3, 'Total Customers', '', (SELECT count(*)::VARCHAR FROM shop_customers)),
    (4, 'Total Orders', '', (SELECT count(*)::VARCHAR FROM delivered)),
    (5, 'Total Revenue', '', (SELECT format('${:,.2f}', sum(total_amount)) FROM delivered)),
    (6, 'Average Order Value', '',
        (SELECT format('${:,.2f}', round(avg(total_amount)::DECIMAL(38, 10), 2)) FROM delivered)),
    (7, 'Top 15% Customers', 'Count', (SELECT top_customer_count::VARCHAR FROM top)),
    (8, '', '% of Revenue',
        (100 * (SELECT top_customers_revenue FROM top) / (SELECT nullif(sum(revenue), 0) FROM {{customer_activity}}))
            ::DECIMAL(38, 10)::DECIMAL(20, 2) || '%')
) AS report(line_no, report_section, metric, value)
ORDER BY line_no
