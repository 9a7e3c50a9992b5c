-- Requests, clients, failures, 404s and bytes per UTC hour.
WITH r AS (SELECT DISTINCT * FROM access_requests)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT ip) AS BIGINT) AS clients, CAST(count_if(status_code BETWEEN 400 AND 599) AS BIGINT) AS failed,
       CAST(count_if(status_code = 404) AS BIGINT) AS not_found, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes
FROM r GROUP BY 1
