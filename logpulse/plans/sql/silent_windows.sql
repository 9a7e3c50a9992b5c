-- Ingest-time windows with no record between the first and last record.
WITH busy AS (SELECT DISTINCT CAST(floor(epoch_us(broker_ts) / 5000000) AS BIGINT) AS slot FROM log_messages),
span AS (SELECT range AS slot FROM range((SELECT min(slot) FROM busy), (SELECT max(slot) FROM busy) + 1))
SELECT to_timestamp(slot * 5) AS window_start, to_timestamp(slot * 5 + 5) AS window_end
FROM span WHERE slot NOT IN (SELECT slot FROM busy)
