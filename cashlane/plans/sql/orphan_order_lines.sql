SELECT d.* FROM order_details d WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_number = d.order_number)
