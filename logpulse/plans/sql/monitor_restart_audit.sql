-- Per run: batches rewritten after restarts and batches stored twice.
WITH b AS (
  SELECT run_id, batch_id, count(DISTINCT written_at) AS writes, count(*) AS nrows,
         count(DISTINCT window_start) AS windows
  FROM window_updates GROUP BY run_id, batch_id
)
SELECT run_id, CAST(count(*) AS BIGINT) AS batches, CAST(count_if(writes > 1) AS BIGINT) AS rewritten_batches,
       CAST(sum(writes - 1) AS BIGINT) AS extra_writes,
       CAST(count_if(nrows > writes * windows) AS BIGINT) AS repeated_batches
FROM b GROUP BY run_id
