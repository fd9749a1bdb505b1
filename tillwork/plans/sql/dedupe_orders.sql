FROM shop_orders WHERE order_id IN (SELECT order_id FROM {{judged_orders}} WHERE kept_order_id IS NULL)
