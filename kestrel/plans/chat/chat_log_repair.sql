-- Chat events with timestamps read in five layouts (then ISO-8601); unreadable rows dropped.
WITH t AS (SELECT *, trim(timestamp) AS s FROM chat_events),
p AS (
  SELECT *, CASE
    WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M')
    WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%d/%m/%Y %H:%M')
    WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%d/%m/%Y %H:%M:%S')
    WHEN regexp_full_match(s, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%m-%d-%Y %H:%M')
    WHEN regexp_full_match(s, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%m-%d-%Y %H:%M:%S')
    WHEN regexp_full_match(s, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y/%m/%d %H:%M')
    WHEN regexp_full_match(s, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y/%m/%d %H:%M:%S')
    WHEN regexp_full_match(s, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%d-%b-%Y %H:%M')
    WHEN regexp_full_match(s, '[0-9]{2}-[A-Za-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%d-%b-%Y %H:%M:%S')
    WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y-%m-%dT%H:%M')
    WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_strptime(s, '%Y-%m-%dT%H:%M:%S.%f')
  END AS ts
  FROM t
), repaired AS (
  SELECT event_id, customer_id, CAST(ts AS TIMESTAMP) AS ts, intent, sentiment, channel, response_time_min, resolved, session_id, churned_30d
  FROM p WHERE ts IS NOT NULL
)
SELECT * FROM repaired
