-- Orders, products sold, units and turnover per existing category. (DuckDB, over the tables registered as views under their names)
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items)
SELECT c.category_id, c.name AS category_name, CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS order_count,
       CAST(COUNT(DISTINCT l.product_id) AS BIGINT) AS product_count, CAST(SUM(l.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(l.quantity * l.price) AS DECIMAL(31,2)) AS turnover
FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
JOIN categories c ON p.category_id = c.category_id
GROUP BY c.category_id, c.name
