-- The request table keyed by request id, with its UTC date.
WITH r AS (SELECT DISTINCT * FROM access_requests)
SELECT request_id, CAST(timezone('UTC', ts) AS DATE) AS log_date, ip, ident, user_name, ts, method, endpoint, protocol, status_code,
       bytes_sent, referrer, user_agent, log_format, follows_id
FROM r
