-- Per window: seconds from its end to the first write and to the first write of its final count.
WITH w AS (
  SELECT run_id, window_start, max(window_end) AS window_end, max(request_count) AS request_count,
         min(written_at) AS first_written_at
  FROM window_updates GROUP BY run_id, window_start
),
f AS (
  SELECT u.run_id, u.window_start, min(u.written_at) AS final_written_at
  FROM window_updates u JOIN w ON u.run_id = w.run_id AND u.window_start = w.window_start
                               AND u.request_count = w.request_count
  GROUP BY u.run_id, u.window_start
)
SELECT w.run_id, w.window_start, w.request_count,
       (epoch_us(w.first_written_at) - epoch_us(w.window_end)) / 1000000.0 AS first_latency_seconds,
       (epoch_us(f.final_written_at) - epoch_us(w.window_end)) / 1000000.0 AS final_latency_seconds
FROM w JOIN f ON w.run_id = f.run_id AND w.window_start = f.window_start
