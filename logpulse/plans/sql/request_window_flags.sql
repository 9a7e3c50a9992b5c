-- Spike and exact 404-flood flags per 5-second window of request time.
WITH r AS (SELECT DISTINCT * FROM access_requests)
SELECT to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 5000000) * 5 + 5) AS window_end,
       CAST(count(*) AS BIGINT) AS request_count, count(*) / 5.0::DOUBLE AS rate,
       count(*) > 15 OR count(*) / 5.0::DOUBLE > 3.0 AS is_spike,
       CAST(count_if(status_code = 404) AS BIGINT) AS not_found, count_if(status_code = 404) > 5 AS is_flood
FROM r GROUP BY 1, 2
