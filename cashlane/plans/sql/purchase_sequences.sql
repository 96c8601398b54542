WITH b AS (SELECT DISTINCT h.customer_number AS c, d.product_code AS p, h.order_date AS day FROM order_headers h JOIN order_details d ON d.order_number = h.order_number),
n AS (SELECT count(DISTINCT c) AS n FROM b),
one AS (SELECT c, p, min(day) AS reached FROM b GROUP BY c, p),
two AS (SELECT one.c, one.p AS p1, b.p AS p2, min(b.day) AS reached FROM one JOIN b ON b.c = one.c AND b.day > one.reached GROUP BY ALL),
latest AS (SELECT c, p, max(day) AS day FROM b GROUP BY c, p),
k1 AS (SELECT p, count(*) AS k FROM one GROUP BY p),
k2 AS (SELECT p1, p2, count(*) AS k FROM two GROUP BY p1, p2),
k3 AS (SELECT p1, p2, l.p AS p3, count(*) AS k FROM two JOIN latest l ON l.c = two.c AND l.day > two.reached GROUP BY ALL),
chains AS (SELECT [k2.p1, k2.p2] AS products, k2.k, k1.k AS before FROM k2 JOIN k1 ON k1.p = k2.p1
           UNION ALL SELECT [k3.p1, k3.p2, k3.p3], k3.k, k2.k FROM k3 JOIN k2 ON k2.p1 = k3.p1 AND k2.p2 = k3.p2)
SELECT products, k AS customer_count, CAST((20000 * k + n) // (2 * n) * 0.01 AS DECIMAL(38,2)) AS support_pct,
       CAST((20000 * k + before) // (2 * before) * 0.01 AS DECIMAL(38,2)) AS follow_pct
FROM chains, n WHERE 20 * k >= n
