-- Order headers of every known customer. (DuckDB, over the tables registered as views under their names)
WITH h AS (SELECT DISTINCT o.customer_id, o.order_id, o.order_date FROM shop_orders o
              WHERE o.order_id IS NOT NULL AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
SELECT customer_id, order_id, order_date FROM h
