-- Registration decision and new customer id per sign-up. (DuckDB, over the tables registered as views under their names)
WITH v AS (
  SELECT request_id, first_name, last_name, email AS raw_email,
         CASE WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL THEN 'missing_fields'
              WHEN NOT regexp_full_match(email, '[A-Za-z0-9._%+\-]+@(?:[A-Za-z0-9\-]+\.)+[A-Za-z]{2,}') THEN 'invalid_email'
         END AS reason
  FROM signups),
vr AS (
  SELECT request_id, first_name, last_name,
         CASE WHEN reason IS NULL THEN split_part(raw_email, '@', 1) || '@' || lower(split_part(raw_email, '@', 2))
              ELSE raw_email END AS email, reason
  FROM v),
first AS (SELECT email, MIN(request_id) AS fr FROM vr WHERE reason IS NULL GROUP BY email),
d AS (
  SELECT vr.request_id, vr.email,
         CASE WHEN vr.reason IS NOT NULL THEN vr.reason
              WHEN EXISTS (SELECT 1 FROM customers c WHERE c.email = vr.email) OR vr.request_id <> first.fr THEN 'email_taken'
              ELSE 'registered' END AS status
  FROM vr LEFT JOIN first ON vr.email = first.email)
SELECT request_id, status,
       CASE WHEN status = 'registered'
            THEN (SELECT COALESCE(max(customer_id), 0) FROM customers) + row_number() OVER (PARTITION BY status = 'registered' ORDER BY request_id)
       END AS customer_id, email
FROM d
