-- Each known customer's orders with total and line count, empty orders included. (DuckDB, over the tables registered as views under their names)
WITH h AS (SELECT DISTINCT o.customer_id, o.order_id, o.order_date FROM shop_orders o
              WHERE o.order_id IS NOT NULL AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)),
per AS (SELECT order_id, SUM(quantity * price) AS t, COUNT(product_id) AS n
        FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items) GROUP BY order_id)
SELECT h.customer_id, h.order_id, h.order_date, CAST(per.t AS DECIMAL(31,2)) AS total_price,
       CAST(COALESCE(per.n, 0) AS BIGINT) AS unique_items
FROM h LEFT JOIN per ON h.order_id = per.order_id
