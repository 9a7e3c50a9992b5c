-- Requests that cannot be rendered and parsed back, with the first broken rule.
WITH r AS (SELECT DISTINCT * FROM access_requests),
q AS (
  SELECT request_id,
         CASE WHEN user_name IS NULL OR referrer IS NULL OR user_agent IS NULL THEN 'missing_field'
              WHEN NOT regexp_full_match(method, '[A-Z]+') THEN 'bad_method'
              WHEN NOT starts_with(endpoint, '/') OR regexp_matches(endpoint, '\s') THEN 'bad_endpoint'
              WHEN status_code NOT BETWEEN 100 AND 599 THEN 'bad_status'
              WHEN bytes_sent < 0 THEN 'bad_bytes' END AS reason
  FROM r
)
SELECT * FROM q WHERE reason IS NOT NULL
