-- Decision and new id per category request. (DuckDB, over the tables registered as views under their names)
WITH d AS (
  SELECT request_id, name, CASE WHEN name IS NULL OR length(name) = 0 THEN 'missing_fields' ELSE 'created' END AS status
  FROM category_requests)
SELECT request_id, status,
       CASE WHEN status = 'created'
            THEN (SELECT COALESCE(max(category_id), 0) FROM categories) + row_number() OVER (PARTITION BY status = 'created' ORDER BY request_id)
       END AS category_id, name
FROM d
