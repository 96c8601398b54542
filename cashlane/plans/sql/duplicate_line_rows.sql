SELECT order_number, product_code, quantity_ordered, price_each, order_line_number, count(*) AS copies
FROM order_details GROUP BY ALL HAVING count(*) > 1
