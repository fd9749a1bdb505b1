-- Every customer with the lowest id that they can reach through shared emails and phones.
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM shop_customers WHERE regexp_matches(email, '(?s)@.*[.]')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM shop_customers
    WHERE length(digits) >= 7 AND regexp_matches(digits, '[1-9]')
), reached(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION
    SELECT reached.customer_id, there.customer_id
    FROM reached JOIN contacts here ON here.customer_id = other_id JOIN contacts there USING (contact)
)
FROM shop_customers JOIN (SELECT customer_id, min(other_id) AS master_id FROM reached GROUP BY 1) USING (customer_id)
