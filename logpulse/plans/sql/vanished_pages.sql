-- Pages whose last answer with status 200-399 is followed by 404s only.
WITH r AS (SELECT DISTINCT * FROM access_requests),
n AS (SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY ts, request_id) AS n FROM r),
l AS (SELECT endpoint, max(n) AS n, max(ts) AS last_found FROM n WHERE status_code BETWEEN 200 AND 399 GROUP BY endpoint),
d AS (SELECT n.*, l.last_found FROM n JOIN l ON n.endpoint = l.endpoint AND n.n > l.n),
p AS (SELECT endpoint, min(ts) AS first_missing FROM d GROUP BY endpoint HAVING bool_and(status_code = 404))
SELECT endpoint, coalesce(referrer, '-') AS referrer, any_value(last_found) AS last_found, any_value(first_missing) AS first_missing,
       CAST(count(*) AS BIGINT) AS dead_requests
FROM d JOIN p USING (endpoint) GROUP BY 1, 2
