-- The ten endpoints with the most 404 responses.
WITH r AS (SELECT DISTINCT * FROM access_requests),
c AS (SELECT endpoint, CAST(count(*) AS BIGINT) AS not_found FROM r WHERE status_code = 404 GROUP BY endpoint),
k AS (SELECT *, row_number() OVER (ORDER BY not_found DESC, endpoint) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, endpoint, not_found FROM k WHERE rank <= 10
