-- The orders that survive cleanup.
SELECT * REPLACE (new_status AS order_status) FROM {{judged_orders}} WHERE kept_order_id IS NULL AND NOT is_dead
