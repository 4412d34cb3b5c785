-- Orders placed, orders with lines, units and turnover per order date. (DuckDB, over the tables registered as views under their names)
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items),
per AS (SELECT order_id, SUM(quantity) AS u, SUM(quantity * price) AS t FROM l WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_date, CAST(COUNT(*) AS BIGINT) AS orders_placed, CAST(COUNT(per.order_id) AS BIGINT) AS orders_with_lines,
       CAST(COALESCE(SUM(per.u), 0) AS BIGINT) AS units_sold, CAST(SUM(per.t) AS DECIMAL(31,2)) AS turnover
FROM o LEFT JOIN per ON o.order_id = per.order_id
WHERE o.order_date IS NOT NULL
GROUP BY o.order_date
