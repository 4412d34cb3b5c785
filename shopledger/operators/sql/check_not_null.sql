-- NULLs in required columns of the shop tables. (DuckDB, over the tables registered as views under their names)
WITH nn AS (
  SELECT DISTINCT * FROM (
    SELECT 'categories' AS table_name, 'not_null:category_id' AS rule, CAST(category_id AS VARCHAR) AS row_key FROM categories WHERE category_id IS NULL
    UNION ALL SELECT 'categories', 'not_null:name', CAST(category_id AS VARCHAR) FROM categories WHERE name IS NULL
    UNION ALL SELECT 'products', 'not_null:product_id', CAST(product_id AS VARCHAR) FROM products WHERE product_id IS NULL
    UNION ALL SELECT 'products', 'not_null:name', CAST(product_id AS VARCHAR) FROM products WHERE name IS NULL
    UNION ALL SELECT 'products', 'not_null:price', CAST(product_id AS VARCHAR) FROM products WHERE price IS NULL
    UNION ALL SELECT 'products', 'not_null:stock', CAST(product_id AS VARCHAR) FROM products WHERE stock IS NULL
    UNION ALL SELECT 'customers', 'not_null:customer_id', CAST(customer_id AS VARCHAR) FROM customers WHERE customer_id IS NULL
    UNION ALL SELECT 'customers', 'not_null:first_name', CAST(customer_id AS VARCHAR) FROM customers WHERE first_name IS NULL
    UNION ALL SELECT 'customers', 'not_null:last_name', CAST(customer_id AS VARCHAR) FROM customers WHERE last_name IS NULL
    UNION ALL SELECT 'customers', 'not_null:email', CAST(customer_id AS VARCHAR) FROM customers WHERE email IS NULL
    UNION ALL SELECT 'shop_orders', 'not_null:order_id', CAST(order_id AS VARCHAR) FROM shop_orders WHERE order_id IS NULL
    UNION ALL SELECT 'order_items', 'not_null:order_item_id', CAST(order_item_id AS VARCHAR) FROM order_items WHERE order_item_id IS NULL
    UNION ALL SELECT 'order_items', 'not_null:quantity', CAST(order_item_id AS VARCHAR) FROM order_items WHERE quantity IS NULL
    UNION ALL SELECT 'order_items', 'not_null:price', CAST(order_item_id AS VARCHAR) FROM order_items WHERE price IS NULL))
SELECT * FROM nn
