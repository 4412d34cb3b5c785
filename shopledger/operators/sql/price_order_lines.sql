-- Valid request lines priced at the current catalog price. (DuckDB, over the tables registered as views under their names)
WITH rl AS (
  SELECT r.request_id, r.customer_id, CAST(u.pos AS INTEGER) AS line_no, u.item.product_id AS product_id,
         u.item.quantity AS quantity,
         CASE WHEN r.customer_id IS NULL OR r.customer_id = 0 OR r.items IS NULL OR len(r.items) = 0 THEN 'missing_fields'
              WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = r.customer_id) THEN 'unknown_customer'
              WHEN u.item IS NULL OR u.item.product_id IS NULL OR u.item.product_id = 0
                   OR u.item.quantity IS NULL OR u.item.quantity <= 0 THEN 'invalid_item'
         END AS reason
  FROM order_requests r
  LEFT JOIN LATERAL (SELECT unnest(r.items) AS item, generate_subscripts(r.items, 1) AS pos) u ON TRUE)
SELECT rl.request_id, rl.line_no, rl.product_id, rl.quantity, p.name AS product_name, p.price AS unit_price,
       CAST(rl.quantity * p.price AS DECIMAL(21,2)) AS line_total,
       CASE WHEN p.product_id IS NULL THEN 'product_not_found' END AS reason
FROM rl LEFT JOIN products p ON rl.product_id = p.product_id
WHERE rl.reason IS NULL
