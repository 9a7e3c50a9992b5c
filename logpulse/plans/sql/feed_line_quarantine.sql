-- Metrics-feed lines the dashboard must skip, with the first reason that applies.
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
)
SELECT feed_id, line_no, received_at, line, reason FROM c WHERE reason IS NOT NULL
