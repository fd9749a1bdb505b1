SELECT 'shop_orders' AS table_name, order_id AS row_id,
       CASE WHEN kept_order_id IS NOT NULL THEN 'delete_duplicate'
            WHEN is_dead THEN 'delete_dead'
            WHEN new_status <> order_status THEN 'mark_incomplete' END AS action,
       kept_order_id
FROM {{judged_orders}} WHERE action IS NOT NULL
UNION ALL
SELECT 'shop_order_items', order_item_id, 'delete_orphan', NULL
FROM shop_order_items ANTI JOIN {{remaining_orders}} USING (order_id) WHERE order_id IS NOT NULL
