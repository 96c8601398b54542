WITH t AS (SELECT h.order_number, h.customer_number, h.order_date, sum(CAST(d.quantity_ordered AS DECIMAL(10,0)) * d.price_each) AS revenue
           FROM order_headers h JOIN order_details d ON d.order_number = h.order_number
           JOIN customers c ON c.customer_number = h.customer_number GROUP BY 1, 2, 3),
b AS (SELECT customer_number, CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM order_headers)) AS INTEGER) AS recency_days,
             count(DISTINCT order_number) AS frequency, CAST(sum(revenue) AS DECIMAL(38,2)) AS monetary FROM t GROUP BY 1),
s AS (SELECT *, CAST(6 - ntile(5) OVER (ORDER BY recency_days ASC, customer_number) AS INTEGER) AS r_score,
               CAST(6 - ntile(5) OVER (ORDER BY frequency DESC, customer_number) AS INTEGER) AS f_score,
               CAST(6 - ntile(5) OVER (ORDER BY monetary DESC, customer_number) AS INTEGER) AS m_score FROM b)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s
