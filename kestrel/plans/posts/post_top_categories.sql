-- Ten most frequent platforms, languages and authors, ties by value, null last.
WITH long AS (
  SELECT 'platform' AS column_name, platform AS value FROM posts
  UNION ALL SELECT 'language', language FROM posts
  UNION ALL SELECT 'author_id', author_id FROM posts
), c AS (SELECT column_name, value, count(*) AS count FROM long GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT column_name, value, count, rank FROM r WHERE rank <= 10
