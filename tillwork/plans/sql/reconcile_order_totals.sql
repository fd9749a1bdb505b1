SELECT order_id, line_count, j.total_amount AS old_amount, corrected_amount AS total_amount,
       j.total_amount IS DISTINCT FROM corrected_amount AS changed
FROM {{judged_orders}} j
