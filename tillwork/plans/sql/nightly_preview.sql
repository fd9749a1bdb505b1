SELECT table_name, row_id, 'updated' AS change, column_name, old_value, new_value FROM {{standardization_preview}}
UNION ALL
SELECT table_name, row_id, 'deleted', NULL, NULL, NULL FROM {{cleanup_preview}} WHERE action LIKE 'delete%'
UNION ALL
SELECT 'shop_orders', order_id, 'updated', edit[1], edit[2], edit[3]
FROM (
    SELECT order_id, unnest([
        ['order_status', stored.order_status, tidy.order_status],
        ['total_amount', stored.total_amount::VARCHAR, tidy.total_amount::VARCHAR],
        ['discount_percent', stored.discount_percent::VARCHAR, tidy.discount_percent::VARCHAR]
    ]) AS edit
    FROM shop_orders stored JOIN {{nightly_maintenance}} tidy USING (order_id)
)
WHERE edit[2] IS DISTINCT FROM edit[3]
