-- Windows whose 404 count rose in each batch, on the upserted ledger.
WITH kept AS (
  SELECT DISTINCT run_id, batch_id, window_start, window_end, request_count, error_404s, written_at
  FROM (SELECT *, max(written_at) OVER (PARTITION BY run_id, batch_id) AS latest FROM window_updates)
  WHERE written_at = latest
),
r AS (
  SELECT run_id, batch_id, error_404s,
         max(error_404s) OVER (PARTITION BY run_id, window_start ORDER BY batch_id
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM kept
)
SELECT run_id, batch_id,
       CAST(count_if(error_404s IS NOT NULL AND error_404s > coalesce(earlier, 0)) AS BIGINT) AS count_404,
       count_if(error_404s IS NOT NULL AND error_404s > coalesce(earlier, 0)) > 5 AS is_flood
FROM r GROUP BY run_id, batch_id
