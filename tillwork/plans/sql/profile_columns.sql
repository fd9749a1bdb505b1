-- A row of nulls keeps the columns of an empty table in view. It is taken out of the counts again.
WITH cells AS (
    SELECT 'shop_customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers UNION ALL BY NAME SELECT NULL AS customer_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'shop_products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_products UNION ALL BY NAME SELECT NULL AS product_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'shop_orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders UNION ALL BY NAME SELECT NULL AS order_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'shop_order_items', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_order_items UNION ALL BY NAME SELECT NULL AS order_item_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'pricing_history', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pricing_history UNION ALL BY NAME SELECT NULL AS price_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *, regexp_matches(column_name, '(_id|price|cost|quantity|amount|percent|total)$') AS is_number,
           regexp_matches(column_name, '(_date|last_updated)$') AS is_day, NOT (is_number OR is_day) AS is_text,
           if(is_number, cell::DECIMAL(38, 2), NULL) AS number,
           if(column_name = 'last_updated', (cell::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE, if(is_day, cell::DATE, NULL))
               AS day
    FROM cells
)
SELECT table_name, column_name, count(*) - 1 AS row_count, row_count - count(cell) AS null_count,
       if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
       if(is_text, count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)), NULL) AS padded_count,
       if(is_text, max(length(cell)), NULL) AS max_length,
       if(is_number, count(*) FILTER (number < 0), NULL) AS negative_count,
       coalesce(arg_min(cell, number), min(day)::VARCHAR) AS lowest,
       coalesce(arg_max(cell, number), max(day)::VARCHAR) AS highest
FROM typed GROUP BY table_name, column_name, is_text, is_number
