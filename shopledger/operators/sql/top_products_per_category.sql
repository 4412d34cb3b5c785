-- Within each existing category, the three products with the highest turnover. (DuckDB, over the tables registered as views under their names)
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items),
pagg AS (
  SELECT p.product_id, p.name AS product_name, COUNT(DISTINCT l.order_id) AS n, SUM(l.quantity) AS units,
         SUM(l.quantity * l.price) AS turnover, MIN(o.order_date) AS first_d, MAX(o.order_date) AS last_d
  FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
  GROUP BY p.product_id, p.name),
ps AS (
  SELECT product_id, product_name, CAST(n AS BIGINT) AS order_count, CAST(units AS BIGINT) AS units_sold,
         CAST(turnover AS DECIMAL(31,2)) AS turnover,
         CASE WHEN units = 0 OR turnover IS NULL THEN NULL ELSE CAST(CAST(sign(CAST(turnover * 100 AS HUGEINT)) * sign(units) * ((2 * abs(CAST(turnover * 100 AS HUGEINT)) + abs(units)) // (2 * abs(units))) AS DECIMAL(31,0)) * 0.01 AS DECIMAL(31,2)) END AS avg_unit_price,
         first_d AS first_sold_date, last_d AS last_sold_date
  FROM pagg),
ranked AS (
  SELECT p.category_id, CAST(row_number() OVER (PARTITION BY p.category_id ORDER BY ps.turnover DESC NULLS FIRST, ps.product_id) AS INTEGER) AS rank,
         ps.product_id, ps.product_name, ps.units_sold, ps.turnover
  FROM ps JOIN products p ON ps.product_id = p.product_id
  WHERE p.category_id IN (SELECT category_id FROM categories))
SELECT * FROM ranked WHERE rank <= 3
