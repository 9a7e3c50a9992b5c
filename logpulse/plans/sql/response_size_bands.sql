-- Requests and bytes per response-size band.
WITH r AS (SELECT DISTINCT * FROM access_requests)
SELECT CASE WHEN bytes_sent < 0 THEN 'invalid' WHEN bytes_sent < 10000 THEN 'small'
            WHEN bytes_sent < 500000 THEN 'medium' ELSE 'large' END AS band,
       CAST(count(*) AS BIGINT) AS requests, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes
FROM r GROUP BY 1
