-- Requests stored more than once.
SELECT request_id, CAST(count(*) AS BIGINT) AS copies FROM access_requests GROUP BY request_id HAVING count(*) > 1
