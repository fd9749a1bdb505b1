SELECT * EXCLUDE (change_id, sent_at)
         REPLACE (if(action = 'unchanged', last_updated::TIMESTAMP, TIMESTAMP '2024-07-01 12:00:00') AS last_updated)
FROM {{edited_products}}
