-- Running metrics folding every stored ledger row, as the original callbacks did.
WITH r AS (
  SELECT *,
         max(error_404s) OVER (PARTITION BY run_id, window_start ORDER BY batch_id
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM window_updates
)
SELECT run_id,
       CAST(sum(request_count) AS BIGINT) AS total_messages,
       CAST(count_if(request_count > 15 OR request_count / 5.0::DOUBLE > 3.0) AS BIGINT) AS spikes_detected,
       arg_max(request_count / 5.0::DOUBLE, (written_at, batch_id, window_start)) AS latest_rate,
       arg_max(strftime(timezone('UTC', window_start), '%H:%M:%S') || ' - ' || strftime(timezone('UTC', window_end), '%H:%M:%S'),
               (written_at, batch_id, window_start)) AS latest_window,
       CAST(count_if(error_404s IS NOT NULL AND error_404s > 0 AND (earlier IS NULL OR error_404s > earlier)) AS BIGINT) AS flood_404
FROM r GROUP BY run_id
