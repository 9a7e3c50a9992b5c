-- Requests, distinct addresses and failures per user agent.
WITH r AS (SELECT DISTINCT * FROM access_requests)
SELECT user_agent, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT ip) AS BIGINT) AS clients,
       CAST(count_if(status_code BETWEEN 400 AND 599) AS BIGINT) AS failed
FROM r GROUP BY user_agent
