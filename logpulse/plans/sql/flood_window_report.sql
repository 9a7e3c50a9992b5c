-- 404 report text and flood alert per current window.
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
       '404 errors in this batch: ' || error_404s AS report,
       CASE WHEN error_404s > 5 THEN '404 flood detected — ' || error_404s || ' errors in this window' END AS alert
FROM cw
