-- The paying customers by falling revenue, and whether each is among the top 15%.
SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id) AS revenue_rank,
       count(*) OVER () AS paying, sum(revenue) OVER () AS paid,
       revenue_rank <= (15 * paying + 99) // 100 AS is_top
FROM {{customer_activity}} WHERE revenue > 0
