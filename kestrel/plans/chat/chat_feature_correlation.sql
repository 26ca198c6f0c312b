-- Pearson correlation of every pair of churn features, with ranks against the label.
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
  SELECT customer_id, name, CAST(v AS DOUBLE) AS v FROM (
    SELECT customer_id, CAST(n_interactions AS DOUBLE) AS n_interactions, CAST(n_channels AS DOUBLE) AS n_channels,
           CAST(n_escalations AS DOUBLE) AS n_escalations, CAST(n_cancellations AS DOUBLE) AS n_cancellations,
           pct_negative, pct_resolved, avg_response_time, CAST(max_response_time AS DOUBLE) AS max_response_time,
           avg_sentiment_score, CAST(span_days AS DOUBLE) AS span_days, CAST(churned_30d AS DOUBLE) AS churned_30d,
           escalation_rate, interactions_per_day
    FROM features)
  UNPIVOT INCLUDE NULLS (v FOR name IN (n_interactions, n_channels, n_escalations, n_cancellations, pct_negative, pct_resolved,
        avg_response_time, max_response_time, avg_sentiment_score, span_days, churned_30d, escalation_rate, interactions_per_day))
), pairs AS (
  SELECT a.name AS col_a, b.name AS col_b, corr(a.v, b.v) AS r
  FROM long a JOIN long b ON a.customer_id = b.customer_id AND a.name < b.name
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY a.name, b.name
), allpairs AS (
  SELECT a.name AS col_a, b.name AS col_b FROM (SELECT DISTINCT name FROM long) a, (SELECT DISTINCT name FROM long) b WHERE a.name < b.name
), r AS (SELECT ap.col_a, ap.col_b, CASE WHEN isnan(p.r) THEN NULL ELSE p.r END AS r FROM allpairs ap LEFT JOIN pairs p USING (col_a, col_b))
SELECT col_a, col_b, r,
       CASE WHEN col_a = 'churned_30d' OR col_b = 'churned_30d' THEN CAST(row_number() OVER (
         PARTITION BY (col_a = 'churned_30d' OR col_b = 'churned_30d')
         ORDER BY abs(r) DESC NULLS LAST, CASE WHEN col_a = 'churned_30d' THEN col_b ELSE col_a END) AS INTEGER) END AS label_rank
FROM r
