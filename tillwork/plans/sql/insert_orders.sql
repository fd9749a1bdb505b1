WITH messages AS (
    SELECT DISTINCT * REPLACE (
        if(list_contains(omitted, 'order_status'), 'Pending', order_status) AS order_status,
        if(list_contains(omitted, 'discount_percent'), '0', discount_percent) AS discount_percent)
    FROM new_orders
), judged AS (
    SELECT *, try_cast(order_date AS DATE) AS ordered, try_cast(ship_date AS DATE) AS shipped,
           if(total_amount SIMILAR TO '-?[0-9]+([.][0-9]+)?', try_cast(total_amount AS DECIMAL(10, 2)), NULL) AS amount,
           if(discount_percent SIMILAR TO '-?[0-9]+([.][0-9]+)?', try_cast(discount_percent AS DECIMAL(5, 2)), NULL)
               AS discount,
           CASE WHEN (order_date, ship_date)
                     IS DISTINCT FROM (strftime(ordered, '%Y-%m-%d'), strftime(shipped, '%Y-%m-%d'))
                     OR year(ordered) NOT BETWEEN 1 AND 9999 OR year(shipped) NOT BETWEEN 1 AND 9999 THEN 'bad_date'
                WHEN (total_amount IS NOT NULL AND amount IS NULL)
                  OR (discount_percent IS NOT NULL AND discount IS NULL)
                     THEN 'bad_number'
                WHEN greatest(length(ship_mode), length(order_status)) > 50 THEN 'too_long'
                WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
                     THEN 'unknown_customer' END AS reject_reason
    FROM messages
)
SELECT intake_id, reject_reason,
       (SELECT coalesce(max(order_id), 0) FROM shop_orders) + row_number() OVER (ORDER BY intake_id) AS order_id,
       customer_id, ordered AS order_date, shipped AS ship_date, ship_mode, order_status,
       amount AS total_amount, discount AS discount_percent
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT intake_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
