-- What each erasure request removed. (DuckDB, over the tables registered as views under their names)
WITH first AS (SELECT customer_id, MIN(request_id) AS fr FROM erasure_requests WHERE customer_id IS NOT NULL GROUP BY customer_id),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE order_id IS NOT NULL),
oc AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM o GROUP BY customer_id),
lc AS (SELECT o.customer_id, COUNT(DISTINCT i.order_item_id) AS n FROM o JOIN order_items i ON i.order_id = o.order_id GROUP BY o.customer_id)
SELECT r.request_id, r.customer_id,
       COALESCE(r.request_id = first.fr AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id), FALSE) AS customer_removed,
       CAST(CASE WHEN r.request_id = first.fr THEN COALESCE(oc.n, 0) ELSE 0 END AS BIGINT) AS orders_removed,
       CAST(CASE WHEN r.request_id = first.fr THEN COALESCE(lc.n, 0) ELSE 0 END AS BIGINT) AS lines_removed
FROM erasure_requests r LEFT JOIN first ON r.customer_id = first.customer_id
LEFT JOIN oc ON r.customer_id = oc.customer_id LEFT JOIN lc ON r.customer_id = lc.customer_id
