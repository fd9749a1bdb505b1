WITH customers AS {{standardize_customers}}, products AS {{standardize_products}}, tidied AS {{tidied_orders}},
lines AS (FROM shop_order_items WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM tidied))
SELECT check_name, b.check_category, b.severity, b.records_checked AS checked_before, b.issues_found AS issues_before,
       a.records_checked AS checked_after, a.issues_found AS issues_after,
       (100 * (issues_before - issues_after) / nullif(issues_before, 0))::DECIMAL(38, 10)::DECIMAL(20, 2)
           AS reduction_pct
FROM {{evaluate_checks}} b
JOIN (
    WITH shop_customers AS (FROM customers), shop_products AS (FROM products),
         shop_orders AS (FROM tidied), shop_order_items AS (FROM lines)
    FROM {{evaluate_checks}}
) a USING (check_name)
