SELECT product_code, product_name, product_line, product_vendor, buy_price FROM products
