-- Requests of each address, split where more than 30 minutes pass between two.
WITH r AS (SELECT DISTINCT * FROM access_requests),
s AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000, true) AS starts FROM r WINDOW w AS (PARTITION BY ip ORDER BY ts, request_id)),
v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY ip ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS visit FROM s)
SELECT ip, min(ts) AS visit_start, max(ts) AS visit_end, CAST(count(*) AS BIGINT) AS requests,
       CAST(count_if(status_code BETWEEN 400 AND 599) AS BIGINT) AS failed, CAST(sum(bytes_sent) AS BIGINT) AS total_bytes,
       arg_min(endpoint, (ts, request_id)) AS entry_endpoint, arg_max(endpoint, (ts, request_id)) AS exit_endpoint
FROM v GROUP BY ip, visit
