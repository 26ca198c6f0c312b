-- Churn features per customer from the repaired chat events.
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
feat AS (
  SELECT customer_id,
    count(session_id) AS n_interactions, count(DISTINCT channel) AS n_channels,
    count(*) FILTER (WHERE intent = 'escalation') AS n_escalations,
    count(*) FILTER (WHERE intent = 'cancellation') AS n_cancellations,
    avg(CASE WHEN sentiment = 'negative' THEN 1.0 ELSE 0.0 END) AS pct_negative,
    avg(resolved) AS pct_resolved, avg(response_time_min) AS avg_response_time,
    CAST(max(response_time_min) AS INTEGER) AS max_response_time,
    avg(CASE sentiment WHEN 'positive' THEN 1.0 WHEN 'negative' THEN -1.0 ELSE 0.0 END) AS avg_sentiment_score,
    CAST(floor(date_diff('second', min(ts), max(ts)) / 86400) AS BIGINT) AS span_days,
    CAST(arg_min(churned_30d, (ts, event_id)) AS INTEGER) AS churned_30d
  FROM repaired GROUP BY customer_id
), features AS (
  SELECT *, CASE WHEN n_interactions > 0 THEN n_escalations / n_interactions END AS escalation_rate,
         n_interactions / (span_days + 1) AS interactions_per_day
  FROM feat
)
SELECT * FROM features
