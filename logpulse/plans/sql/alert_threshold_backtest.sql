-- Alerting windows, episodes and runs at every distinct count, one comparison per threshold.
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
c AS (
  SELECT 'spike' AS kind, run_id, window_start, request_count AS value FROM cw
  UNION ALL SELECT 'flood', run_id, window_start, error_404s FROM cw),
t AS (SELECT DISTINCT kind, value AS threshold FROM c)
SELECT t.kind, t.threshold, CAST(count(c.value) AS BIGINT) AS alert_windows,
       CAST(count(c.value) - count(p.value) AS BIGINT) AS episodes, CAST(count(DISTINCT c.run_id) AS BIGINT) AS runs
FROM t LEFT JOIN c ON c.kind = t.kind AND c.value > t.threshold
LEFT JOIN c p ON p.kind = c.kind AND p.run_id = c.run_id AND p.window_start = c.window_start - INTERVAL 5 SECOND AND p.value > t.threshold
GROUP BY 1, 2
