WITH b AS (SELECT least((SELECT min(order_date) FROM order_headers), (SELECT min(payment_date) FROM payments)) AS lo,
                  greatest((SELECT max(order_date) FROM order_headers), (SELECT max(payment_date) FROM payments)) AS hi),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM b)
SELECT calendar_date, CAST(year(calendar_date) AS INTEGER) AS year, CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       CAST(month(calendar_date) AS INTEGER) AS month, strftime(calendar_date, '%B') AS month_name FROM d
