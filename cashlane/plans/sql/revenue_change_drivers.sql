WITH s AS (SELECT p.product_line, d.product_code, year(h.order_date) AS y, sum(d.quantity_ordered) AS u, sum(CAST(d.quantity_ordered AS DECIMAL(10,0)) * d.price_each) AS r
           FROM order_details d JOIN order_headers h ON h.order_number = d.order_number JOIN products p ON p.product_code = d.product_code GROUP BY ALL),
years AS (SELECT DISTINCT year(order_date) AS y FROM order_headers WHERE year(order_date) > (SELECT min(year(order_date)) FROM order_headers)),
c AS (SELECT coalesce(a.product_line, b.product_line) AS product_line, years.y, CAST(coalesce(a.u, 0) AS HUGEINT) AS u, CAST(coalesce(b.u, 0) AS HUGEINT) AS u0,
             CAST(coalesce(a.r, 0) * 100 AS HUGEINT) AS r, CAST(coalesce(b.r, 0) * 100 AS HUGEINT) AS r0
      FROM years CROSS JOIN (SELECT DISTINCT product_code FROM s) k
      LEFT JOIN s a ON a.product_code = k.product_code AND a.y = years.y LEFT JOIN s b ON b.product_code = k.product_code AND b.y = years.y - 1
      WHERE a.y IS NOT NULL OR b.y IS NOT NULL),
e AS (SELECT *, u > 0 AND u0 > 0 AS continues, CASE WHEN u > 0 AND u0 > 0 THEN sign(r * u0 - u * r0) * ((2 * abs(r * u0 - u * r0) + u0) // (2 * u0)) ELSE 0 END AS price FROM c)
SELECT product_line, CAST(y AS INTEGER) AS order_year, CAST(sum(r) * 0.01 AS DECIMAL(38,2)) AS revenue, CAST(sum(r0) * 0.01 AS DECIMAL(38,2)) AS previous_revenue,
       CAST(sum(price) * 0.01 AS DECIMAL(38,2)) AS price_effect, CAST(sum(CASE WHEN continues THEN r - r0 - price ELSE 0 END) * 0.01 AS DECIMAL(38,2)) AS quantity_effect,
       CAST(sum(CASE WHEN continues THEN 0 ELSE r END) * 0.01 AS DECIMAL(38,2)) AS new_effect,
       CAST(sum(CASE WHEN continues THEN 0 ELSE -r0 END) * 0.01 AS DECIMAL(38,2)) AS dropped_effect
FROM e GROUP BY product_line, y
