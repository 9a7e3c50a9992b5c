-- Missing batch-id ranges between each run's first and last stored batch.
WITH b AS (SELECT DISTINCT run_id, batch_id FROM window_updates),
p AS (SELECT run_id, batch_id, lag(batch_id) OVER (PARTITION BY run_id ORDER BY batch_id) AS prev FROM b)
SELECT run_id, prev + 1 AS first_missing, batch_id - 1 AS last_missing, batch_id - prev - 1 AS missing_count
FROM p WHERE prev IS NOT NULL AND batch_id - prev > 1
