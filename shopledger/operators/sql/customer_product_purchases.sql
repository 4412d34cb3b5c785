-- Orders, units and spend per known customer and existing product. (DuckDB, over the tables registered as views under their names)
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items)
SELECT o.customer_id, l.product_id, CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS order_count,
       CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.quantity * l.price) AS DECIMAL(31,2)) AS spent
FROM l JOIN o ON l.order_id = o.order_id
WHERE o.customer_id IN (SELECT customer_id FROM customers) AND l.product_id IN (SELECT product_id FROM products)
GROUP BY 1, 2
