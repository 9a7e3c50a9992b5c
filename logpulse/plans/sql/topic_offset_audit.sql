-- Records, offset range, gaps and tombstones per topic partition.
SELECT kafka_partition, CAST(count(*) AS BIGINT) AS records, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing_offsets,
       CAST(count_if(payload IS NULL) AS BIGINT) AS null_payloads, min(broker_ts) AS first_broker_ts,
       max(broker_ts) AS last_broker_ts
FROM log_messages GROUP BY kafka_partition
