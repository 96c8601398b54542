WITH changes AS (SELECT DISTINCT ON (change_id) * FROM order_changes),
held AS (SELECT *, lead(changed_at) OVER (PARTITION BY order_number ORDER BY changed_at, change_id) AS held_until FROM changes),
due AS (SELECT order_number, customer_number, required_date, held_until, greatest(changed_at, CAST(required_date + 1 AS TIMESTAMP)) AS overdue_at
        FROM held WHERE op <> 'D' AND shipped_date IS NULL
        AND coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')), '') NOT IN ('shipped', 'cancelled'))
SELECT DISTINCT ON (order_number) order_number, customer_number, required_date, overdue_at FROM due
WHERE (held_until IS NULL OR overdue_at < held_until) AND overdue_at <= (SELECT max(changed_at) - INTERVAL 11 DAY FROM order_changes)
ORDER BY order_number, overdue_at
