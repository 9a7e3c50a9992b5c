-- Metrics per run and over all runs.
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
)
SELECT run_id, CAST(count(*) AS BIGINT) AS windows, CAST(sum(request_count) AS BIGINT) AS total_messages,
       CAST(count_if(is_spike) AS BIGINT) AS spikes_detected, CAST(count_if(is_flood) AS BIGINT) AS floods_detected,
       CAST(sum(error_404s) AS BIGINT) AS total_404_lines
FROM cw GROUP BY ROLLUP (run_id)
