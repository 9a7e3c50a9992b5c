-- Delays of repeated payloads after their first copy, bucketed.
WITH r AS (SELECT * FROM log_messages WHERE payload IS NOT NULL),
f AS (
  SELECT payload, arg_min((kafka_partition, kafka_offset), (broker_ts, kafka_partition, kafka_offset)) AS pos,
         min(broker_ts) AS first_ts, count(*) AS n
  FROM r GROUP BY payload HAVING count(*) > 1
),
l AS (
  SELECT (epoch_us(r.broker_ts) - epoch_us(f.first_ts)) / 1000000.0 AS delay
  FROM r JOIN f ON r.payload = f.payload
  WHERE (r.kafka_partition, r.kafka_offset) <> f.pos
)
SELECT CASE WHEN delay < 1 THEN '0-1s' WHEN delay < 10 THEN '1-10s' WHEN delay < 60 THEN '10s-1m'
            WHEN delay < 600 THEN '1m-10m' ELSE '10m+' END AS delay_bucket,
       CAST(count(*) AS BIGINT) AS copies, max(delay) AS max_delay_seconds
FROM l GROUP BY 1
