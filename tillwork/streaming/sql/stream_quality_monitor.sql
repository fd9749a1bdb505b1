SELECT order_date, count(DISTINCT order_id) AS orders_checked,
       count(*) FILTER (check_no = 4) AS invalid_ship_dates,
       count(*) FILTER (check_no = 7) AS invalid_date_sequences,
       count(*) FILTER (check_no = 10) AS excessive_discounts,
       count(*) FILTER (check_no = 11) AS zero_value_orders,
       count(*) FILTER (check_no = 16) AS invalid_customer_refs,
       count(DISTINCT row_id) AS failing_orders
FROM shop_orders
LEFT JOIN (FROM {{list_quality_offenders}} JOIN {{quality_catalog}} USING (check_name))
    ON order_id = row_id AND check_no IN (4, 7, 10, 11, 16)
GROUP BY 1
