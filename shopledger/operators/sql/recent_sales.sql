-- Per product sales over orders dated within 30 days before the month-end close of the latest order month. (DuckDB, over the tables registered as views under their names)
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items)
SELECT p.product_id, p.name AS product_name, CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS order_count,
       CAST(SUM(l.quantity) AS BIGINT) AS units_sold, CAST(SUM(l.quantity * l.price) AS DECIMAL(31,2)) AS turnover
FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
WHERE o.order_date >= (SELECT last_day(max(order_date)) FROM shop_orders) - INTERVAL 30 DAY
GROUP BY p.product_id, p.name
