-- Class counts, shares, imbalance ratio and balanced class weights of each post label column.
WITH long AS (
  SELECT 'hate_speech' AS label_column, hate_speech AS class FROM posts
  UNION ALL SELECT 'spam', spam FROM posts
  UNION ALL SELECT 'label', label FROM posts
), c AS (SELECT label_column, CAST(class AS INTEGER) AS class, count(*) AS count FROM long GROUP BY ALL)
SELECT label_column, class, count, count / sum(count) OVER w AS share,
       max(count) OVER w / min(count) OVER w AS imbalance,
       sum(count) OVER w / (count(*) OVER w * count) AS class_weight
FROM c WINDOW w AS (PARTITION BY label_column)
