WITH c AS (SELECT order_number, order_date, required_date, shipped_date,
                  nullif(trim(status, E' \t\n\r\f\x0B'), '') AS status,
                  nullif(trim(comments, E' \t\n\r\f\x0B'), '') AS comments, customer_number FROM order_headers)
SELECT * FROM c WHERE order_number IS NOT NULL AND customer_number IS NOT NULL AND order_date IS NOT NULL AND required_date IS NOT NULL
