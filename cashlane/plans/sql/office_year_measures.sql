WITH fo AS (
SELECT d.order_number, d.order_line_number, h.order_date, h.customer_number, cro.employee_number, cro.office_code,
       d.product_code, h.status, d.quantity_ordered AS quantity, CAST(CAST(d.quantity_ordered AS DECIMAL(10,0)) * d.price_each AS DECIMAL(38,2)) AS revenue,
       CAST(CAST(d.quantity_ordered AS DECIMAL(10,0)) * (d.price_each - p.buy_price) AS DECIMAL(38,2)) AS gross_margin
FROM order_details d JOIN order_headers h ON h.order_number = d.order_number
LEFT JOIN (SELECT c.customer_number, c.customer_name, c.sales_rep_employee_number AS employee_number,
          e.last_name || ' ' || e.first_name AS employee_name, trim(e.office_code) AS office_code
   FROM customers c LEFT JOIN employees e ON e.employee_number = c.sales_rep_employee_number) cro ON cro.customer_number = h.customer_number
LEFT JOIN products p ON p.product_code = d.product_code
), fa AS (
SELECT p.customer_number, p.check_number, cro.employee_number, cro.office_code, p.payment_date, p.amount
FROM payments p LEFT JOIN (SELECT c.customer_number, c.customer_name, c.sales_rep_employee_number AS employee_number,
          e.last_name || ' ' || e.first_name AS employee_name, trim(e.office_code) AS office_code
   FROM customers c LEFT JOIN employees e ON e.employee_number = c.sales_rep_employee_number) cro ON cro.customer_number = p.customer_number
),
o AS (SELECT office_code, CAST(year(order_date) AS INTEGER) AS year, sum(revenue) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
             sum(gross_margin) AS gross_margin, count(DISTINCT order_number) AS order_count
      FROM fo GROUP BY 1, 2),
p AS (SELECT office_code, CAST(year(payment_date) AS INTEGER) AS year, sum(amount) AS paid FROM fa GROUP BY 1, 2)
SELECT coalesce(o.office_code, p.office_code) AS office_code, coalesce(o.year, p.year) AS year,
       CAST(o.revenue AS DECIMAL(38,2)) AS revenue, o.units, CAST(o.gross_margin AS DECIMAL(38,2)) AS gross_margin, o.order_count,
       CAST(CAST((sign(CAST(o.revenue * 100 AS HUGEINT)) * sign(CAST(o.order_count * 100 AS HUGEINT)) * ((2 * abs(CAST(o.revenue * 100 AS HUGEINT)) * 100 + abs(CAST(o.order_count * 100 AS HUGEINT))) // nullif(2 * abs(CAST(o.order_count * 100 AS HUGEINT)), 0))) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS average_basket,
       CAST(p.paid AS DECIMAL(38,2)) AS paid, CAST(o.revenue - p.paid AS DECIMAL(38,2)) AS unpaid,
       CAST(CAST((sign(CAST((p.paid) * 100 AS HUGEINT)) * sign(CAST((o.revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST((p.paid) * 100 AS HUGEINT)) * 10000 + abs(CAST((o.revenue) * 100 AS HUGEINT))) // nullif(2 * abs(CAST((o.revenue) * 100 AS HUGEINT)), 0))) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS recovery_pct
FROM o FULL OUTER JOIN p ON o.office_code IS NOT DISTINCT FROM p.office_code AND o.year = p.year
