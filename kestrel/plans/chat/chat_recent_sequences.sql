-- Ten most recent events per customer as coded steps, oldest first, zero-padded in front.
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
),
ordered AS (SELECT *, row_number() OVER (ORDER BY customer_id, ts, event_id) AS g FROM repaired),
iv AS (SELECT intent, row_number() OVER (ORDER BY min(g)) - 1 AS i FROM ordered GROUP BY intent),
cv AS (SELECT channel, row_number() OVER (ORDER BY min(g)) - 1 AS i FROM ordered GROUP BY channel),
coded AS (
  SELECT o.customer_id, o.ts, o.event_id, o.churned_30d,
         [CAST((iv.i + 1) / (SELECT count(*) FROM iv) AS DOUBLE),
          CAST(CASE o.sentiment WHEN 'negative' THEN 0.0 WHEN 'neutral' THEN 0.5 WHEN 'positive' THEN 1.0 ELSE 0.5 END AS DOUBLE),
          CAST(cv.i / greatest((SELECT count(*) FROM cv) - 1, 1) AS DOUBLE),
          CAST(o.resolved AS DOUBLE),
          CAST(CASE WHEN o.response_time_min > 60 THEN 1.0 ELSE o.response_time_min / 60 END AS DOUBLE)] AS step,
         row_number() OVER (PARTITION BY o.customer_id ORDER BY o.ts DESC, o.event_id DESC) AS k
  FROM ordered o JOIN iv USING (intent) JOIN cv USING (channel)
), recent AS (SELECT * FROM coded WHERE k <= 10),
per AS (
  SELECT customer_id, list(step ORDER BY ts, event_id, k DESC) AS steps, count(*) AS n,
         arg_min(churned_30d, (ts, event_id)) AS churned_30d
  FROM recent GROUP BY customer_id
)
SELECT customer_id,
       list_concat(list_transform(range(10 - n), lambda x: [0.0, 0.0, 0.0, 0.0, 0.0]::DOUBLE[]), steps) AS sequence,
       CAST(n AS INTEGER) AS n_events, CAST(churned_30d AS INTEGER) AS churned_30d
FROM per
