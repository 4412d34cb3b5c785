-- Customers grouped by the month of their first order with lines. (DuckDB, over the tables registered as views under their names)
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items),
c AS (SELECT DISTINCT customer_id, first_name, last_name, email FROM customers),
cagg AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, COUNT(DISTINCT l.order_id) AS n,
         SUM(l.quantity) AS items, SUM(l.quantity * l.price) AS spent,
         MIN(o.order_date) AS first_d, MAX(o.order_date) AS last_d
  FROM l JOIN o ON l.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id
  GROUP BY ALL),
cs AS (
  SELECT customer_id, first_name, last_name, email, CAST(n AS BIGINT) AS order_count,
         CAST(items AS BIGINT) AS total_items, CAST(spent AS DECIMAL(31,2)) AS total_spent,
         CASE WHEN spent IS NULL THEN NULL ELSE CAST(CAST(sign(CAST(spent * 100 AS HUGEINT)) * sign(n) * ((2 * abs(CAST(spent * 100 AS HUGEINT)) + abs(n)) // (2 * abs(n))) AS DECIMAL(31,0)) * 0.01 AS DECIMAL(31,2)) END AS avg_order_value,
         first_d AS first_order_date, last_d AS last_order_date
  FROM cagg)
SELECT CAST(date_trunc('month', first_order_date) AS DATE) AS cohort_month, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(order_count) AS BIGINT) AS orders, CAST(SUM(total_spent) AS DECIMAL(38,2)) AS total_spent
FROM cs WHERE first_order_date IS NOT NULL GROUP BY 1
