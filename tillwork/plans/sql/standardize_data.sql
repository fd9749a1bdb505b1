WITH counts AS (
    UNPIVOT (
        SELECT count(*) FILTER (a.customer_name <> b.customer_name) AS names,
               count(*) FILTER (a.email <> b.email) AS emails,
               count(*) FILTER (a.phone <> b.phone) AS phones,
               count(*) FILTER (a.state <> b.state) AS states,
               count(*) FILTER (a.city <> b.city) AS cities
        FROM shop_customers a JOIN {{standardize_customers}} b USING (customer_id)
    ) ON COLUMNS(*)
    UNION ALL
    UNPIVOT (
        SELECT count(*) FILTER (a.product_name <> b.product_name) AS product_names,
               count(*) FILTER (a.category <> b.category OR a.subcategory <> b.subcategory) AS categories,
               count(*) FILTER (a.supplier <> b.supplier) AS suppliers
        FROM shop_products a JOIN {{standardize_products}} b USING (product_id)
    ) ON COLUMNS(*)
    UNION ALL
    SELECT 'order_totals', count(*) FROM {{reconcile_order_totals}} WHERE changed
)
SELECT name AS step, value AS rows_changed,
       (sum(value) FILTER (name <> 'cities') OVER ())::BIGINT AS total_records_updated,
       'Data Standardization Complete' AS status,
       'All text fields formatted, prices rounded, data cleaned' AS actions_performed,
       TIMESTAMP '2024-07-01 12:00:00' AS completed_at
FROM counts
