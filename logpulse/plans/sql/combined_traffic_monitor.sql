-- Records and 404 matches per ingest-time window, with both flags.
SELECT to_timestamp(floor(epoch_us(broker_ts) / 5000000) * 5) AS window_start, to_timestamp(floor(epoch_us(broker_ts) / 5000000) * 5) + INTERVAL 5 SECOND AS window_end,
       CAST(count(*) AS BIGINT) AS request_count, count(*) / 5.0::DOUBLE AS rate,
       count(*) > 15 OR count(*) / 5.0::DOUBLE > 3.0 AS is_spike,
       CAST(count_if(coalesce(contains(CAST(payload AS VARCHAR), '404'), false)) AS BIGINT) AS error_404s,
       count_if(coalesce(contains(CAST(payload AS VARCHAR), '404'), false)) > 5 AS is_flood
FROM log_messages GROUP BY 1, 2
