-- Failures and 404s per endpoint and UTC hour, with the change since the previous hour.
WITH r AS (SELECT DISTINCT * FROM access_requests),
h AS (
  SELECT endpoint, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start,
         CAST(count(*) AS BIGINT) AS requests,
         CAST(count_if(status_code BETWEEN 400 AND 599) AS BIGINT) AS failed,
         CAST(count_if(status_code = 404) AS BIGINT) AS not_found
  FROM r GROUP BY 1, 2
)
SELECT h.endpoint, h.hour_start, h.requests, h.failed, h.not_found,
       h.failed - coalesce(p.failed, 0) AS failed_change,
       h.not_found - coalesce(p.not_found, 0) AS not_found_change
FROM h LEFT JOIN h p ON p.endpoint = h.endpoint AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
