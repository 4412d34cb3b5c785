-- Each known customer's order with its priced lines nested and the order total. (DuckDB, over the tables registered as views under their names)
WITH h AS (SELECT DISTINCT o.customer_id, o.order_id, o.order_date FROM shop_orders o
              WHERE o.order_id IS NOT NULL AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)),
ol AS (
  SELECT l.order_item_id, l.order_id, l.product_id, p.name AS product_name, l.quantity, l.price AS unit_price,
         CAST(l.quantity * l.price AS DECIMAL(21,2)) AS line_total
  FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items) l
  JOIN products p ON l.product_id = p.product_id
  WHERE l.order_id IN (SELECT order_id FROM h)),
nested AS (
  SELECT order_id,
         list(struct_pack(product_id := product_id, product_name := product_name, quantity := quantity,
                          unit_price := unit_price, line_total := line_total) ORDER BY order_item_id) AS items,
         SUM(line_total) AS t
  FROM ol GROUP BY order_id)
SELECT h.customer_id, h.order_id, h.order_date, COALESCE(n.items, []) AS items,
       CAST(COALESCE(n.t, 0) AS DECIMAL(31,2)) AS total_price
FROM h LEFT JOIN nested n ON h.order_id = n.order_id
