-- Restricted deletion decision per erasure request. (DuckDB, over the tables registered as views under their names)
WITH first AS (SELECT customer_id, MIN(request_id) AS fr FROM erasure_requests WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT r.request_id, r.customer_id,
       CASE WHEN r.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id) THEN 'not_found'
            WHEN EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = r.customer_id) THEN 'has_orders'
            WHEN r.request_id = first.fr THEN 'deleted'
            ELSE 'not_found' END AS status
FROM erasure_requests r LEFT JOIN first ON r.customer_id = first.customer_id
