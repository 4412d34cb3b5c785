-- Answers each logged GET of one category by id. (DuckDB, over the tables registered as views under their names)
WITH asked AS (
  SELECT request_id, regexp_extract(path, '^/categories/([^/]+)$', 1) AS seg
  FROM request_log WHERE method = 'GET' AND regexp_full_match(path, '/categories/[^/]+')),
ids AS (SELECT request_id, CASE WHEN regexp_full_match(seg, '[0-9]+') THEN TRY_CAST(seg AS BIGINT) END AS category_id FROM asked)
SELECT ids.request_id, ids.category_id, ids.category_id IS NOT NULL AS valid_id, c.category_id IS NOT NULL AS found, c.name
FROM ids LEFT JOIN categories c ON ids.category_id = c.category_id
