SELECT product_id, effective_date AS valid_from, lead(effective_date) OVER timeline - 1 AS valid_to, price_id,
       new_price AS price, coalesce(old_price <> lag(new_price) OVER timeline, false) AS chain_break
FROM (
    FROM pricing_history WHERE product_id IS NOT NULL AND effective_date IS NOT NULL AND new_price IS NOT NULL
    QUALIFY price_id = max(price_id) OVER (PARTITION BY product_id, effective_date)
)
WINDOW timeline AS (PARTITION BY product_id ORDER BY effective_date)
