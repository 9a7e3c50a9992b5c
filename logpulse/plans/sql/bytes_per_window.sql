-- Requests, total and largest bytes per event-time window.
WITH dec AS (
  SELECT kafka_partition, kafka_offset, broker_ts, payload,
         try(decode(payload)) AS text,
         regexp_replace(try(decode(payload)), '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS trimmed
  FROM log_messages
),
dec2 AS (
  SELECT *,
         coalesce(regexp_matches(trimmed, '^"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*"$'), false) AS decoded
  FROM dec
),
lines AS (
  SELECT kafka_partition, kafka_offset, broker_ts, payload, decoded,
         CASE WHEN decoded THEN json_extract_string(trimmed, '$') END AS log_line,
         CASE WHEN payload IS NULL THEN 'null_payload'
              WHEN text IS NULL THEN 'not_utf8'
              WHEN NOT decoded THEN 'not_json_string' END AS decode_failure
  FROM dec2
),
m AS (
  SELECT *,
         coalesce(regexp_full_match(log_line, '(\S+) (\S+) (.+?) \[([^\]]+)\] "(\S+) (\S+) ([^"\s]+)" (\d{3}) (\d+) "([^"]*)" "([^"]*)"'), false) AS is_acc,
         coalesce(regexp_full_match(log_line, '(\S+) (.+?) \[([^\]]+)\] (\d{3}) "([^"]*)" "([^"]*)" "([^:"]+): ([^"]*)" "([^"]*)"'), false) AS is_err0
  FROM lines
),
f AS (
  SELECT *, is_err0 AND NOT is_acc AS is_err,
    CASE WHEN is_acc THEN regexp_extract(log_line, '^(\S+) (\S+) (.+?) \[([^\]]+)\] "(\S+) (\S+) ([^"\s]+)" (\d{3}) (\d+) "([^"]*)" "([^"]*)"$',
         ['ip','ident','user_name','time','method','endpoint','protocol','status_code','bytes_sent','referrer','user_agent']) END AS a,
    CASE WHEN is_err0 AND NOT is_acc THEN regexp_extract(log_line, '^(\S+) (.+?) \[([^\]]+)\] (\d{3}) "([^"]*)" "([^"]*)" "([^:"]+): ([^"]*)" "([^"]*)"$',
         ['ip','user_name','time','status_code','referrer','user_agent','error_type','error_message','endpoint']) END AS e
  FROM m
),
t AS (
  SELECT *,
    CAST(try_strptime(coalesce(a.time, e.time), '%d/%b/%Y/%H/%M/%S') AS TIMESTAMP) AS ets,
    TRY_CAST(coalesce(a.status_code, e.status_code) AS INTEGER) AS st,
    TRY_CAST(a.bytes_sent AS BIGINT) AS nbytes
  FROM f
),
g AS (
  SELECT *, (is_acc OR is_err) AND ets IS NOT NULL AND st IS NOT NULL AND (NOT is_acc OR nbytes IS NOT NULL) AS good
  FROM t
),
parsed AS (
  SELECT kafka_partition, kafka_offset, broker_ts, payload, log_line, decode_failure,
    CASE WHEN good AND is_acc THEN 'access' WHEN good AND is_err THEN 'error' ELSE 'malformed' END AS kind,
    CASE WHEN good THEN coalesce(a.ip, e.ip) END AS ip,
    CASE WHEN good THEN coalesce(a.user_name, e.user_name) END AS user_name,
    CASE WHEN good THEN timezone('UTC', ets) END AS event_ts,
    CASE WHEN good THEN a.method END AS method,
    CASE WHEN good THEN coalesce(a.endpoint, e.endpoint) END AS endpoint,
    CASE WHEN good THEN a.protocol END AS protocol,
    CASE WHEN good THEN st END AS status_code,
    CASE WHEN good THEN nbytes END AS bytes_sent,
    CASE WHEN good THEN coalesce(a.referrer, e.referrer) END AS referrer,
    CASE WHEN good THEN coalesce(a.user_agent, e.user_agent) END AS user_agent,
    CASE WHEN good THEN e.error_type END AS error_type,
    CASE WHEN good THEN e.error_message END AS error_message,
    CASE WHEN NOT (is_acc OR is_err) THEN 'no_layout' WHEN NOT good THEN 'bad_time' END AS parse_failure
  FROM g
)
SELECT to_timestamp(floor(epoch_us(event_ts) / 5000000) * 5) AS window_start, CAST(count(*) AS BIGINT) AS requests,
       CAST(sum(bytes_sent) AS BIGINT) AS total_bytes, max(bytes_sent) AS max_bytes
FROM parsed WHERE kind = 'access' GROUP BY 1
