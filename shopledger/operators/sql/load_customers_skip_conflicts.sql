-- Customer rows kept by a load that skips id and exact-address clashes. (DuckDB, over the tables registered as views under their names)
WITH c AS (SELECT DISTINCT customer_id, first_name, last_name, email, role FROM customers)
SELECT * FROM c
WHERE email IS NULL OR customer_id = (SELECT MIN(c2.customer_id) FROM c c2 WHERE c2.email = c.email)
