-- 25-bin density histograms of each churn feature per churn label.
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
),
long AS (
  SELECT churned_30d, name AS feature, v FROM (
    SELECT churned_30d, CAST(n_interactions AS DOUBLE) AS n_interactions, CAST(n_channels AS DOUBLE) AS n_channels,
           CAST(n_escalations AS DOUBLE) AS n_escalations, CAST(n_cancellations AS DOUBLE) AS n_cancellations,
           pct_negative, pct_resolved, avg_response_time, CAST(max_response_time AS DOUBLE) AS max_response_time,
           avg_sentiment_score, CAST(span_days AS DOUBLE) AS span_days, escalation_rate, interactions_per_day
    FROM features)
  UNPIVOT (v FOR name IN (n_interactions, n_channels, n_escalations, n_cancellations, pct_negative, pct_resolved,
        avg_response_time, max_response_time, avg_sentiment_score, span_days, escalation_rate, interactions_per_day))
), rg AS (SELECT feature, churned_30d, min(v) AS lo0, max(v) AS hi0, count(*) AS n FROM long GROUP BY ALL),
rr AS (SELECT *, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rg),
ww AS (SELECT *, (hi - lo) / 25 AS w FROM rr),
b AS (SELECT long.feature, long.churned_30d, least(CAST(floor((v - lo) / w) AS BIGINT) + 1, 25) AS bin
      FROM long JOIN ww USING (feature, churned_30d)),
cnt AS (SELECT feature, churned_30d, bin, count(*) AS c FROM b GROUP BY ALL)
SELECT ww.feature, ww.churned_30d, CAST(k AS INTEGER) AS bin, lo + (k - 1) * w AS bin_start, lo + k * w AS bin_end,
       coalesce(cnt.c, 0) AS count, coalesce(cnt.c, 0) / (n * w) AS density
FROM ww CROSS JOIN range(1, 26) r(k)
LEFT JOIN cnt ON cnt.feature = ww.feature AND cnt.churned_30d = ww.churned_30d AND cnt.bin = k
