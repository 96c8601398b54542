SELECT 'order_details' AS table_name, 'orphan_line' AS check_name, count(*) FILTER (WHERE order_number NOT IN (SELECT order_number FROM order_headers)) AS violations FROM order_details
UNION ALL SELECT 'order_details', 'unknown_product', count(*) FILTER (WHERE product_code NOT IN (SELECT product_code FROM products)) FROM order_details
UNION ALL SELECT 'order_details', 'repeated_row', (SELECT count(*) FROM order_details) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_details))
UNION ALL SELECT 'order_details', 'bad_quantity', count(*) FILTER (WHERE quantity_ordered IS NULL OR quantity_ordered <= 0) FROM order_details
UNION ALL SELECT 'order_headers', 'unknown_customer', count(*) FILTER (WHERE customer_number NOT IN (SELECT customer_number FROM customers)) FROM order_headers
UNION ALL SELECT 'order_headers', 'no_lines', count(*) FILTER (WHERE order_number NOT IN (SELECT order_number FROM order_details)) FROM order_headers
UNION ALL SELECT 'order_headers', 'ship_before_order', count(*) FILTER (WHERE shipped_date < order_date) FROM order_headers
UNION ALL SELECT 'order_headers', 'null_status', count(*) FILTER (WHERE status IS NULL) FROM order_headers
UNION ALL SELECT 'customers', 'no_rep', count(*) FILTER (WHERE sales_rep_employee_number IS NULL) FROM customers
UNION ALL SELECT 'customers', 'unknown_rep', count(*) FILTER (WHERE sales_rep_employee_number IS NOT NULL AND sales_rep_employee_number NOT IN (SELECT employee_number FROM employees)) FROM customers
UNION ALL SELECT 'employees', 'unknown_office', count(*) FILTER (WHERE trim(office_code) NOT IN (SELECT office_code FROM offices)) FROM employees
UNION ALL SELECT 'payments', 'unknown_customer', count(*) FILTER (WHERE customer_number NOT IN (SELECT customer_number FROM customers)) FROM payments
UNION ALL SELECT 'payments', 'repeated_row', (SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments))
UNION ALL SELECT 'payments', 'bad_amount', count(*) FILTER (WHERE amount IS NULL OR amount <= 0) FROM payments
