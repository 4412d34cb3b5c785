-- Per product, lines sold below its current catalog price. (DuckDB, over the tables registered as views under their names)
WITH l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items)
SELECT l.product_id, COUNT(*) AS line_count, CAST(SUM(l.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(l.quantity * l.price) AS DECIMAL(31,2)) AS turnover
FROM l JOIN products p ON l.product_id = p.product_id
WHERE l.price < p.price GROUP BY l.product_id
