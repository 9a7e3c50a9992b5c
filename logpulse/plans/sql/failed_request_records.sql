-- Failed requests as error records with catalog texts.
WITH r AS (SELECT DISTINCT * FROM access_requests)
SELECT r.request_id, r.ip, r.user_name, r.ts, r.status_code, r.referrer, r.user_agent, c.error_type, c.error_message, r.endpoint
FROM r LEFT JOIN status_catalog c ON r.status_code = c.status_code
WHERE r.status_code BETWEEN 400 AND 599
