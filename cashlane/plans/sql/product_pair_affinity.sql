WITH b AS (SELECT DISTINCT d.order_number, d.product_code FROM order_details d
           WHERE d.order_number IN (SELECT order_number FROM order_headers)),
n AS (SELECT count(DISTINCT order_number) AS n FROM b),
c AS (SELECT product_code, count(*) AS k FROM b GROUP BY 1),
p AS (SELECT x.product_code AS product_a, y.product_code AS product_b, count(*) AS pair_orders
      FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_code < y.product_code GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, p.pair_orders, ca.k AS orders_a, cb.k AS orders_b,
       CAST(p.pair_orders AS DOUBLE) * (SELECT n FROM n) / (CAST(ca.k AS DOUBLE) * cb.k) AS lift
FROM p JOIN c ca ON ca.product_code = p.product_a JOIN c cb ON cb.product_code = p.product_b
