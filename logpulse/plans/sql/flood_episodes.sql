-- Consecutive flood windows of each run grouped into episodes.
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
f AS (
  SELECT *, CAST(epoch(window_start) AS BIGINT) // 5
            - row_number() OVER (PARTITION BY run_id ORDER BY window_start) AS island
  FROM cw WHERE is_flood
)
SELECT run_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
       CAST(count(*) AS BIGINT) AS windows, CAST(sum(error_404s) AS BIGINT) AS errors_404, max(error_404s) AS peak_404s
FROM f GROUP BY run_id, island
