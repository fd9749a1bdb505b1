SELECT 'Order Cleanup Complete' AS status,
       count(*) FILTER (action = 'delete_duplicate') AS duplicates_deleted,
       count(*) FILTER (action = 'delete_dead') AS dead_orders_deleted,
       count(*) FILTER (action = 'delete_orphan') AS lines_deleted,
       count(*) FILTER (action <> 'mark_incomplete') AS records_deleted,
       count(*) FILTER (action = 'mark_incomplete') AS records_updated,
       (SELECT count(*) FROM {{remaining_orders}}) AS orders_left,
       (SELECT count(*) FROM shop_order_items) - lines_deleted AS lines_left,
       'Removed orders older than 90 days' AS cleanup_criteria, TIMESTAMP '2024-07-01 12:00:00' AS completed_at
FROM {{cleanup_preview}}
