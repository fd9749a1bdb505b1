WITH flawed AS (
    SELECT *, CASE WHEN customer_name IS NULL THEN 'missing_name'
                   WHEN greatest(length(customer_name), length(email)) > 100
                     OR greatest(length(phone), length(tier)) > 20
                        OR greatest(length(customer_segment), length(city), length(state)) > 50 THEN 'too_long'
                   WHEN registration_date IS DISTINCT FROM strftime(registered, '%Y-%m-%d')
                        OR year(registered) NOT BETWEEN 1 AND 9999 THEN 'bad_date' END AS flaw
    FROM (
        SELECT DISTINCT *, if(list_contains(omitted, 'loyalty_tier'), 'Bronze', loyalty_tier) AS tier,
               try_cast(registration_date AS DATE) AS registered
        FROM new_customers
    )
), judged AS (
    SELECT *, coalesce(flaw, CASE
        WHEN EXISTS (FROM shop_customers s WHERE lower(s.email) = lower(m.email))
          OR EXISTS (FROM flawed e WHERE e.flaw IS NULL AND e.intake_id < m.intake_id
                                   AND lower(e.email) = lower(m.email))
        THEN 'duplicate_email' END) AS reject_reason
    FROM flawed m
)
SELECT intake_id, reject_reason,
       (SELECT coalesce(max(customer_id), 0) FROM shop_customers) + row_number() OVER (ORDER BY intake_id)
           AS customer_id,
       customer_name, email, registered AS registration_date, tier AS loyalty_tier
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT intake_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
