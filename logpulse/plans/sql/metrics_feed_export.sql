-- Metrics history rendered as JSON-lines feed lines.
WITH cw AS (
  SELECT run_id, window_start, max(window_end) AS window_end,
         max(request_count) AS request_count,
         coalesce(max(error_404s), 0) AS error_404s,
         max(batch_id) AS last_batch_id,
         count(DISTINCT batch_id) AS updates,
         max(request_count) / 5.0::DOUBLE AS rate,
         (max(request_count) > 15 OR max(request_count) / 5.0::DOUBLE > 3.0) AS is_spike,
         coalesce(max(error_404s), 0) > 5 AS is_flood
  FROM window_updates
  GROUP BY run_id, window_start
),
h AS (
  SELECT run_id, CAST(epoch(window_start) AS BIGINT) AS seq,
         CAST(sum(request_count) OVER w AS BIGINT) AS total_messages,
         CAST(sum(CAST(is_spike AS INT)) OVER w AS BIGINT) AS spikes_detected,
         rate AS latest_rate,
         strftime(timezone('UTC', window_start), '%H:%M:%S') || ' - ' || strftime(timezone('UTC', window_end), '%H:%M:%S') AS latest_window,
         CAST(sum(CAST(error_404s > 0 AS INT)) OVER w AS BIGINT) AS flood_404
  FROM cw
  WINDOW w AS (PARTITION BY run_id ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT run_id, seq,
       to_json({'seq': seq, 'total_messages': total_messages, 'spikes_detected': spikes_detected,
                'latest_rate': latest_rate, 'latest_window': latest_window, 'flood_404': flood_404}) AS line
FROM h
