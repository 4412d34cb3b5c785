-- What each cancellation request returned and refunds. (DuckDB, over the tables registered as views under their names)
WITH o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items),
found AS (
  SELECT r.request_id, r.order_id, row_number() OVER (PARTITION BY r.order_id ORDER BY r.request_id) AS turn
  FROM cancellation_requests r JOIN o ON r.order_id = o.order_id AND r.customer_id = o.customer_id),
sums AS (
  SELECT l.order_id, SUM(l.quantity) FILTER (WHERE p.product_id IS NOT NULL) AS units, SUM(l.quantity * l.price) AS paid
  FROM l LEFT JOIN products p ON l.product_id = p.product_id GROUP BY l.order_id)
SELECT r.request_id, r.customer_id, r.order_id,
       CASE WHEN f.turn = 1 THEN 'cancelled' WHEN f.turn > 1 THEN 'already_cancelled' ELSE 'not_found' END AS status,
       CAST(COALESCE(s.units, 0) AS BIGINT) AS units_returned, CAST(COALESCE(s.paid, 0) AS DECIMAL(31,2)) AS refund
FROM cancellation_requests r
LEFT JOIN found f ON f.request_id = r.request_id
LEFT JOIN sums s ON s.order_id = r.order_id AND f.turn = 1
