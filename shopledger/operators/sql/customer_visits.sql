-- Customers' visits (calls at most 3 days apart), their steps and outcome. (DuckDB, over the tables registered as views under their names)
WITH calls AS (
    SELECT user_id, received_at, request_id,
           method || ' ' || CASE WHEN split_part(path, '?', 1) = '/users/login' THEN '/users/login'
               ELSE regexp_replace(split_part(path, '?', 1), '^(/categories|/users)/[^/]+$', '\1/{id}') END AS route
    FROM request_log WHERE user_id IS NOT NULL),
gaps AS (
    SELECT *, CASE WHEN received_at > lag(received_at) OVER w + INTERVAL 3 DAY THEN 1 ELSE 0 END AS starts
    FROM calls WINDOW w AS (PARTITION BY user_id ORDER BY received_at, request_id)),
numbered AS (
    SELECT *, sum(starts) OVER w AS visit, row_number() OVER w AS step,
           route IN ('GET /products', 'GET /categories', 'GET /categories/{id}') AS browsing, route = 'POST /orders' AS ordering
    FROM gaps WINDOW w AS (PARTITION BY user_id ORDER BY received_at, request_id))
SELECT user_id, min(received_at) AS started_at, max(received_at) AS ended_at, list(route ORDER BY step) AS steps,
       CASE WHEN min(step) FILTER (browsing) < max(step) FILTER (ordering) THEN 'browsed_then_ordered'
            WHEN bool_or(ordering) THEN 'ordered' WHEN bool_or(browsing) THEN 'browsed' ELSE 'other' END AS outcome
FROM numbered GROUP BY user_id, visit
