-- Failure codes without a catalog row.
WITH r AS (SELECT DISTINCT * FROM access_requests)
SELECT status_code, CAST(count(*) AS BIGINT) AS requests, min(ts) AS first_ts, max(ts) AS last_ts
FROM r WHERE status_code BETWEEN 400 AND 599 AND status_code NOT IN (SELECT status_code FROM status_catalog)
GROUP BY status_code
