WITH ch AS (SELECT DISTINCT * FROM order_changes),
w AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT h.order_number, h.order_date, h.required_date, h.shipped_date, h.status, h.comments, h.customer_number
FROM order_headers h WHERE h.order_number NOT IN (SELECT order_number FROM w)
UNION ALL
SELECT order_number, order_date, required_date, shipped_date, status, comments, customer_number FROM w WHERE op <> 'D'
