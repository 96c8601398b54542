WITH ch AS (SELECT DISTINCT order_number, change_id, op, status, changed_at FROM order_changes)
SELECT order_number, change_id, op, status, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current
FROM ch WINDOW w AS (PARTITION BY order_number ORDER BY changed_at, change_id)
