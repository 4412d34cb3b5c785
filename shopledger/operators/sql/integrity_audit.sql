-- Every rule violation across the shop tables. (DuckDB, over the tables registered as views under their names)
WITH neg AS (SELECT DISTINCT 'order_items' AS table_name, 'price_non_negative' AS rule, CAST(order_item_id AS VARCHAR) AS row_key
           FROM order_items WHERE price < 0),
nn AS (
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
    UNION ALL SELECT 'order_items', 'not_null:price', CAST(order_item_id AS VARCHAR) FROM order_items WHERE price IS NULL)),
uq AS (
  SELECT 'categories' AS table_name, 'unique:category_id' AS rule, CAST(category_id AS VARCHAR) AS row_key FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'products', 'unique:product_id', CAST(product_id AS VARCHAR) FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'customers', 'unique:customer_id', CAST(customer_id AS VARCHAR) FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'customers', 'unique:email', email FROM customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
  UNION ALL SELECT 'shop_orders', 'unique:order_id', CAST(order_id AS VARCHAR) FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'order_items', 'unique:order_item_id', CAST(order_item_id AS VARCHAR) FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING COUNT(*) > 1),
fk AS (
  SELECT DISTINCT * FROM (
    SELECT 'products' AS table_name, 'fk:category_id' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products p
      WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = p.category_id)
    UNION ALL SELECT 'shop_orders', 'fk:customer_id', CAST(order_id AS VARCHAR) FROM shop_orders o
      WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
    UNION ALL SELECT 'order_items', 'fk:order_id', CAST(order_item_id AS VARCHAR) FROM order_items i
      WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
    UNION ALL SELECT 'order_items', 'fk:product_id', CAST(order_item_id AS VARCHAR) FROM order_items i
      WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)))
SELECT * FROM neg UNION SELECT * FROM nn UNION SELECT * FROM uq UNION SELECT * FROM fk
