-- Traffic report text and spike alert per current window.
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
SELECT run_id, window_start,
       chr(10) || '----> Window ' || strftime(timezone('UTC', window_start), '%Y-%m-%d %H:%M:%S') || ' - '
         || strftime(timezone('UTC', window_end), '%Y-%m-%d %H:%M:%S') || chr(10) || 'Total requests: ' || request_count
         || chr(10) || 'Rate: ' || printf('%.2f', rate) || ' msgs/sec' AS report,
       CASE WHEN is_spike THEN 'TRAFFIC SPIKE DETECTED — ' || request_count || ' requests ('
         || printf('%.2f', rate) || ' msg/sec)' END AS alert
FROM cw
