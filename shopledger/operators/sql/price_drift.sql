-- Order lines whose price paid differs from the current catalog price. (DuckDB, over the tables registered as views under their names)
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items)
SELECT l.order_item_id, l.product_id, l.price AS sale_price, p.price AS current_price,
       CAST(p.price - l.price AS DECIMAL(11,2)) AS difference
FROM l JOIN products p ON l.product_id = p.product_id
WHERE l.price IS NOT NULL AND l.price <> p.price
