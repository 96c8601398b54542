SELECT h.order_number, h.customer_number, h.order_date,
       CAST(sum(CAST(d.quantity_ordered AS DECIMAL(10,0)) * d.price_each) AS DECIMAL(38,2)) AS revenue, count(*) AS line_count
FROM order_headers h JOIN order_details d ON d.order_number = h.order_number
GROUP BY h.order_number, h.customer_number, h.order_date
