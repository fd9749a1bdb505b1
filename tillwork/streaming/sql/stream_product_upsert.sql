SELECT * EXCLUDE (action, sent_at) REPLACE (if(action = 'unchanged', last_updated, sent_at)::TIMESTAMP AS last_updated)
FROM {{edited_products}}
