-- Requests, failures and bytes per method and path.
WITH r AS (SELECT DISTINCT * FROM access_requests)
SELECT upper(method) AS method, split_part(endpoint, '?', 1) AS path, CAST(count(*) AS BIGINT) AS requests,
       CAST(count_if(status_code BETWEEN 400 AND 599) AS BIGINT) AS failed, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes
FROM r GROUP BY 1, 2
