WITH m AS (SELECT p.product_line, strftime(date_trunc('month', h.order_date), '%Y-%m-%d') AS month,
                  CAST(sum(d.quantity_ordered * d.price_each) AS DECIMAL(38,2)) AS revenue, CAST(sum(d.quantity_ordered) AS BIGINT) AS units,
                  CAST(sum(d.quantity_ordered * (d.price_each - p.buy_price)) AS DECIMAL(38,2)) AS gross_margin,
                  count(DISTINCT d.order_number) AS order_count
           FROM order_details d JOIN order_headers h USING (order_number) LEFT JOIN products p USING (product_code) GROUP BY 1, 2)
SELECT *, CAST(CAST((CAST(revenue * 100 AS HUGEINT) * 2 + order_count) // (2 * order_count) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS average_basket
FROM m
