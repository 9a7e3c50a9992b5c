-- Requests, failures and first and last time per signed-in user.
WITH r AS (SELECT DISTINCT * FROM access_requests),
u AS (SELECT regexp_replace(user_name, '^\s+|\s+$', '', 'g') AS "user", status_code, ts FROM r WHERE user_name IS NOT NULL)
SELECT "user", CAST(count(*) AS BIGINT) AS requests, CAST(count_if(status_code BETWEEN 400 AND 599) AS BIGINT) AS failed,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM u WHERE "user" NOT IN ('', '-') GROUP BY "user"
