-- Non-NULL references that name no parent row. (DuckDB, over the tables registered as views under their names)
WITH fk AS (
  SELECT DISTINCT * FROM (
    SELECT 'products' AS table_name, 'fk:category_id' AS rule, CAST(product_id AS VARCHAR) AS row_key FROM products p
      WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = p.category_id)
    UNION ALL SELECT 'shop_orders', 'fk:customer_id', CAST(order_id AS VARCHAR) FROM shop_orders o
      WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
    UNION ALL SELECT 'order_items', 'fk:order_id', CAST(order_item_id AS VARCHAR) FROM order_items i
      WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
    UNION ALL SELECT 'order_items', 'fk:product_id', CAST(order_item_id AS VARCHAR) FROM order_items i
      WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)))
SELECT * FROM fk
