-- 28x28 character-share image per post: position i holds the share of symbol i mod 27 (a-z, space).
WITH t AS (SELECT post_id, lower(coalesce(text, '')) AS s FROM posts),
c AS (
  SELECT post_id, list_transform(str_split('abcdefghijklmnopqrstuvwxyz ', ''), lambda ch: length(s) - length(replace(s, ch, ''))) AS counts FROM t
), sh AS (
  SELECT post_id, CASE WHEN list_sum(counts) > 0 THEN list_transform(counts, lambda k: k / list_sum(counts)) ELSE list_transform(counts, lambda k: 0.0) END AS shares FROM c
)
SELECT post_id, list_transform(range(784), lambda i: CAST(shares[(i % 27) + 1] AS FLOAT)) AS pixels FROM sh
