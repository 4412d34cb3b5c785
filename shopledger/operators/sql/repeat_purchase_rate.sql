-- Per month of first order, the share of customers with a second order within 90 days, among customers whose 90 days are over (DuckDB, over the tables registered as views under their names)
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT order_item_id, order_id FROM order_items),
placed AS (
  SELECT DISTINCT o.order_id, o.customer_id, o.order_date FROM o JOIN l ON l.order_id = o.order_id
  WHERE o.order_date IS NOT NULL AND o.customer_id IN (SELECT customer_id FROM customers)),
first AS (
  SELECT customer_id, MIN(order_date) AS first_date FROM placed GROUP BY customer_id
  HAVING MIN(order_date) + INTERVAL 90 DAY <= (SELECT last_day(MAX(order_date)) FROM shop_orders)),
early AS (
  SELECT p.customer_id, f.first_date, COUNT(*) AS n FROM placed p JOIN first f ON p.customer_id = f.customer_id
  WHERE p.order_date <= f.first_date + INTERVAL 90 DAY GROUP BY p.customer_id, f.first_date)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS cohort_month, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       COUNT(*) FILTER (WHERE n >= 2) / COUNT(*) AS repeat_rate
FROM early GROUP BY 1
