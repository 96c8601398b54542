WITH g AS (SELECT customer_number, order_date,
                  date_diff('day', lag(order_date) OVER (PARTITION BY customer_number ORDER BY order_date, order_number), order_date) AS gap
           FROM order_headers),
a AS (SELECT customer_number, count(*) AS order_count, sum(gap) AS s, count(gap) AS n, max(gap) AS max_gap, max(order_date) AS last_order_date
      FROM g GROUP BY 1 HAVING count(*) >= 2)
SELECT customer_number, order_count, CAST(CAST((sign(CAST(s AS HUGEINT)) * sign(CAST(n AS HUGEINT)) * ((2 * abs(CAST(s AS HUGEINT)) * 100 + abs(CAST(n AS HUGEINT))) // nullif(2 * abs(CAST(n AS HUGEINT)), 0))) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS avg_gap_days, CAST(max_gap AS INTEGER) AS max_gap_days, last_order_date FROM a
