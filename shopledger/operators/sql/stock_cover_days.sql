-- Days each product's stock lasts at its sales rate over the 30 days up to the month-end close of the latest order month (DuckDB, over the tables registered as views under their names)
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity FROM order_items),
close_day AS (SELECT last_day(max(order_date)) AS d FROM shop_orders),
u AS (
  SELECT l.product_id, SUM(l.quantity) AS units FROM l JOIN o ON l.order_id = o.order_id, close_day
  WHERE o.order_date > close_day.d - INTERVAL 30 DAY AND o.order_date <= close_day.d
  GROUP BY l.product_id)
SELECT p.product_id, p.name AS product_name, p.stock, CAST(COALESCE(u.units, 0) AS BIGINT) AS units_in_window,
       COALESCE(u.units, 0) / 30 AS daily_rate,
       CASE WHEN COALESCE(u.units, 0) > 0 THEN p.stock * 30 / u.units END AS cover_days
FROM products p LEFT JOIN u ON p.product_id = u.product_id
