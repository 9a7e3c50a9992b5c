-- One row per distinct payload: its earliest record and number of copies.
SELECT (arg_min((kafka_partition, kafka_offset, broker_ts), (broker_ts, kafka_partition, kafka_offset)))[1] AS kafka_partition,
       (arg_min((kafka_partition, kafka_offset, broker_ts), (broker_ts, kafka_partition, kafka_offset)))[2] AS kafka_offset,
       min(broker_ts) AS broker_ts, payload, CAST(count(*) AS BIGINT) AS copies
FROM log_messages WHERE payload IS NOT NULL GROUP BY payload
