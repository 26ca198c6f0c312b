-- Value counts of intent, sentiment and channel with null as a value, ranks, top-10 flags and distinct counts.
WITH long AS (
  SELECT 'intent' AS column_name, intent AS value FROM chat_events
  UNION ALL SELECT 'sentiment', sentiment FROM chat_events
  UNION ALL SELECT 'channel', channel FROM chat_events
), c AS (SELECT column_name, value, count(*) AS count FROM long GROUP BY column_name, value),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT column_name, value, count, rank, rank <= 10 AS top10,
       (SELECT count(DISTINCT value) FROM long l WHERE l.column_name = r.column_name) AS n_distinct
FROM r
