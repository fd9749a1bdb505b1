WITH spellings(table_name, column_name, spelling, row_count) AS (
    SELECT 'shop_customers', 'customer_segment', customer_segment, count(*) FROM shop_customers GROUP BY ALL
    UNION ALL SELECT 'shop_customers', 'loyalty_tier', loyalty_tier, count(*) FROM shop_customers GROUP BY ALL
    UNION ALL SELECT 'shop_orders', 'ship_mode', ship_mode, count(*) FROM shop_orders GROUP BY ALL
    UNION ALL SELECT 'shop_orders', 'order_status', order_status, count(*) FROM shop_orders GROUP BY ALL
), declared(declared_for, declared_label) AS (
    SELECT 'loyalty_tier', unnest(['Platinum', 'Gold', 'Silver', 'Bronze'])
    UNION ALL SELECT 'order_status', unnest(['Pending', 'Delivered', 'Cancelled', 'Failed', 'Refunded', 'Incomplete'])
)
SELECT table_name, column_name, spelling,
       coalesce(declared_label, trim(first(spelling) OVER most_common_first, ' ')) AS label, row_count
FROM spellings
LEFT JOIN declared ON column_name = declared_for AND lower(trim(spelling, ' ')) = lower(declared_label)
WHERE trim(spelling, ' ') <> ''
WINDOW most_common_first AS (PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY row_count DESC, spelling)
QUALIFY spelling <> label
