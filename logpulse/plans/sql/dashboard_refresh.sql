-- Dashboard labels of each feed's newest valid snapshot.
WITH t AS (
  SELECT feed_id, line_no, received_at, line, trim(line, chr(32) || chr(9) || chr(13) || chr(10)) AS txt
  FROM metric_feed
),
c AS (
  SELECT *,
    CASE WHEN txt = '' THEN 'blank'
         WHEN NOT json_valid(txt) THEN 'not_json'
         WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(txt, '$.seq'), 'NULL') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_seq'
         WHEN coalesce(json_type(txt, '$.total_messages'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
           OR coalesce(json_type(txt, '$.spikes_detected'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
           OR coalesce(json_type(txt, '$.flood_404'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
           OR coalesce(json_type(txt, '$.latest_rate'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
           OR coalesce(json_type(txt, '$.latest_window'), 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'bad_type'
    END AS reason
  FROM t
),
v AS (
  SELECT feed_id, line_no,
         CAST(txt ->> '$.seq' AS BIGINT) AS seq,
         CAST(txt ->> '$.total_messages' AS BIGINT) AS total_messages,
         CAST(txt ->> '$.spikes_detected' AS BIGINT) AS spikes_detected,
         CAST(txt ->> '$.flood_404' AS BIGINT) AS flood_404,
         CAST(txt ->> '$.latest_rate' AS DOUBLE) AS latest_rate,
         txt ->> '$.latest_window' AS latest_window
  FROM c WHERE reason IS NULL
),
b AS (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY seq DESC, line_no DESC) AS rn FROM v)
SELECT feed_id, seq,
       'Logs/sec: ' || printf('%.2f', coalesce(latest_rate, 0.0)) AS rate_label,
       'Total logs: ' || coalesce(total_messages, 0) AS total_label,
       'Spikes detected: ' || coalesce(spikes_detected, 0) AS spikes_label,
       '404 Floods: ' || coalesce(flood_404, 0) AS floods_label,
       'Current window: ' || coalesce(latest_window, 'N/A') AS window_label
FROM b WHERE rn = 1
