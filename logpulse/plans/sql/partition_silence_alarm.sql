-- Times of over 10 seconds without a record in a topic partition.
WITH t AS (SELECT DISTINCT kafka_partition, broker_ts FROM log_messages),
n AS (SELECT *, lead(broker_ts) OVER (PARTITION BY kafka_partition ORDER BY broker_ts) AS next FROM t)
SELECT kafka_partition, broker_ts AS silent_since, broker_ts + INTERVAL 10 SECOND AS alarm_at, next AS resumed_at
FROM n WHERE coalesce(next, (SELECT max(broker_ts) FROM t)) > broker_ts + INTERVAL 10 SECOND
