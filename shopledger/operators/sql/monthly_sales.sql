-- Orders, buyers, units and turnover per calendar month of the order date. (DuckDB, over the tables registered as views under their names)
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS order_count,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS customer_count, CAST(SUM(l.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(l.quantity * l.price) AS DECIMAL(31,2)) AS turnover
FROM l JOIN o ON l.order_id = o.order_id
WHERE o.order_date IS NOT NULL
GROUP BY 1
