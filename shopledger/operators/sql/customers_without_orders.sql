-- Customers to whom no order refers. (DuckDB, over the tables registered as views under their names)
SELECT DISTINCT c.customer_id, c.email FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
