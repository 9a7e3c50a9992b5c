-- Values that fail more than all requests do, each dimension counted on its own.
WITH q AS (SELECT DISTINCT * FROM access_requests),
o AS (SELECT count(*) AS n, count_if(status_code BETWEEN 400 AND 599) AS f FROM q),
v AS (
  SELECT 'ip' AS dimension, coalesce(ip, '-') AS value, count(*) AS requests, count_if(status_code BETWEEN 400 AND 599) AS failed FROM q GROUP BY 2
  UNION ALL SELECT 'user_name' AS dimension, coalesce(user_name, '-') AS value, count(*) AS requests, count_if(status_code BETWEEN 400 AND 599) AS failed FROM q GROUP BY 2
  UNION ALL SELECT 'method' AS dimension, coalesce(method, '-') AS value, count(*) AS requests, count_if(status_code BETWEEN 400 AND 599) AS failed FROM q GROUP BY 2
  UNION ALL SELECT 'endpoint' AS dimension, coalesce(endpoint, '-') AS value, count(*) AS requests, count_if(status_code BETWEEN 400 AND 599) AS failed FROM q GROUP BY 2
  UNION ALL SELECT 'protocol' AS dimension, coalesce(protocol, '-') AS value, count(*) AS requests, count_if(status_code BETWEEN 400 AND 599) AS failed FROM q GROUP BY 2
  UNION ALL SELECT 'referrer' AS dimension, coalesce(referrer, '-') AS value, count(*) AS requests, count_if(status_code BETWEEN 400 AND 599) AS failed FROM q GROUP BY 2
  UNION ALL SELECT 'user_agent' AS dimension, coalesce(user_agent, '-') AS value, count(*) AS requests, count_if(status_code BETWEEN 400 AND 599) AS failed FROM q GROUP BY 2)
SELECT dimension, value, CAST(requests AS BIGINT) AS requests, CAST(failed AS BIGINT) AS failed,
       failed::DOUBLE / requests / (f::DOUBLE / n) AS lift, failed - requests * (f::DOUBLE / n) AS excess_failed
FROM v, o WHERE CAST(failed AS HUGEINT) * n > CAST(requests AS HUGEINT) * f
