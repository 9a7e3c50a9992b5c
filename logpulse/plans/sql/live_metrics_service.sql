-- The running metrics over all ingest-time windows of the topic.
WITH w AS (
  SELECT floor(epoch_us(broker_ts) / 5000000) * 5 AS start, count(*) AS n,
         count_if(coalesce(contains(CAST(payload AS VARCHAR), '404'), false)) AS not_found
  FROM log_messages GROUP BY 1)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_messages, CAST(count_if(n > 15) AS BIGINT) AS spikes_detected,
       coalesce(arg_max(n / 5.0::DOUBLE, start), 0.0::DOUBLE) AS latest_rate,
       coalesce(strftime(make_timestamp(CAST(max(start) * 1000000 AS BIGINT)), '%H:%M:%S') || ' - '
                || strftime(make_timestamp(CAST((max(start) + 5) * 1000000 AS BIGINT)), '%H:%M:%S'), '') AS latest_window,
       CAST(count_if(not_found > 0) AS BIGINT) AS flood_404
FROM w
