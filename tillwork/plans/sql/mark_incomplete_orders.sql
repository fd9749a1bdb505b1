SELECT o.* REPLACE (j.new_status AS order_status) FROM shop_orders o JOIN {{judged_orders}} j USING (order_id)
