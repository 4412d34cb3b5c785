-- Status of each order line: clean or the first broken rule. (DuckDB, over the tables registered as views under their names)
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM shop_orders WHERE order_id IS NOT NULL),
l AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, price FROM order_items)
SELECT l.order_item_id,
       CASE WHEN l.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders s WHERE s.order_id = l.order_id) THEN 'unknown_order'
            WHEN l.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) THEN 'unknown_product'
            WHEN l.price IS NULL THEN 'null_price'
            WHEN l.price < 0 THEN 'negative_price'
            ELSE 'clean' END AS status
FROM l
