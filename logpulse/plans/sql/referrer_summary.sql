-- Requests and distinct clients per referring host.
WITH r AS (SELECT DISTINCT * FROM access_requests)
SELECT CASE WHEN strpos(referrer, '://') > 0 THEN lower(regexp_extract(referrer, '://([^/?#]*)', 1)) ELSE '' END AS host,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT ip) AS BIGINT) AS clients
FROM r WHERE referrer IS NOT NULL AND referrer <> '-' GROUP BY 1
