-- Customers whose address equals another stored address when case is ignored. (DuckDB, over the tables registered as views under their names)
WITH c AS (SELECT DISTINCT customer_id, email FROM customers WHERE email IS NOT NULL),
g AS (SELECT lower(email) AS f, COUNT(*) AS n FROM c GROUP BY lower(email) HAVING COUNT(DISTINCT email) >= 2)
SELECT g.f AS folded_email, c.customer_id, c.email, CAST(g.n AS BIGINT) AS group_size
FROM c JOIN g ON lower(c.email) = g.f
