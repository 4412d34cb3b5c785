-- Order lines with missing prices filled from the catalog. (DuckDB, over the tables registered as views under their names)
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items)
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, CAST(COALESCE(l.price, p.price) AS DECIMAL(10,2)) AS price
FROM l LEFT JOIN products p ON l.product_id = p.product_id
