-- Records containing 404 per 5-second ingest-time window, with flood flags.
SELECT to_timestamp(floor(epoch_us(broker_ts) / 5000000) * 5) AS window_start, to_timestamp(floor(epoch_us(broker_ts) / 5000000) * 5) + INTERVAL 5 SECOND AS window_end,
       CAST(count(*) AS BIGINT) AS error_404s, count(*) > 5 AS is_flood
FROM log_messages WHERE contains(CAST(payload AS VARCHAR), '404') GROUP BY 1, 2
