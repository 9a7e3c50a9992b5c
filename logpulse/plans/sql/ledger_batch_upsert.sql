-- The ledger with each retried batch replacing its earlier write.
SELECT DISTINCT run_id, batch_id, window_start, window_end, request_count, error_404s, written_at
FROM (
  SELECT *, max(written_at) OVER (PARTITION BY run_id, batch_id) AS latest
  FROM window_updates
)
WHERE written_at = latest
