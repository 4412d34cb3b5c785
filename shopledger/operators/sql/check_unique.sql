-- Key values occurring more than once. (DuckDB, over the tables registered as views under their names)
WITH uq AS (
  SELECT 'categories' AS table_name, 'unique:category_id' AS rule, CAST(category_id AS VARCHAR) AS row_key FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'products', 'unique:product_id', CAST(product_id AS VARCHAR) FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'customers', 'unique:customer_id', CAST(customer_id AS VARCHAR) FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'customers', 'unique:email', email FROM customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_orders', 'unique:order_id', CAST(order_id AS VARCHAR) FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'order_items', 'unique:order_item_id', CAST(order_item_id AS VARCHAR) FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING COUNT(*) > 1)
SELECT * FROM uq
