-- Requests and bytes per UTC hour and status class.
WITH r AS (SELECT DISTINCT * FROM access_requests)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start, CASE WHEN status_code BETWEEN 200 AND 299 THEN 'success' WHEN status_code BETWEEN 300 AND 399 THEN 'redirect'
            WHEN status_code BETWEEN 400 AND 499 THEN 'client_error' WHEN status_code BETWEEN 500 AND 599 THEN 'server_error'
            ELSE '' END AS code_type,
       CAST(count(*) AS BIGINT) AS requests, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes
FROM r GROUP BY 1, 2
