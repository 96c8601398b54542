WITH o AS (SELECT customer_number, date_trunc('month', order_date) AS m FROM order_headers),
c AS (SELECT customer_number, min(m) AS cohort_month FROM o GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, o.m) AS INTEGER) AS months_since,
             count(DISTINCT o.customer_number) AS active_customers
      FROM o JOIN c ON c.customer_number = o.customer_number GROUP BY 1, 2)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, months_since, active_customers, cohort_size,
       CAST(CAST((sign(CAST((active_customers)  AS HUGEINT)) * sign(CAST((cohort_size)  AS HUGEINT)) * ((2 * abs(CAST((active_customers)  AS HUGEINT)) * 10000 + abs(CAST((cohort_size)  AS HUGEINT))) // nullif(2 * abs(CAST((cohort_size)  AS HUGEINT)), 0))) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS retention_pct
FROM a JOIN s ON s.cohort_month = a.cohort_month
