-- Daily review workload from each moderation model's test precision and recall at 0.5.
WITH m AS (
  SELECT model,
         count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
         count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
         count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn
  FROM model_scores WHERE task = 'moderation' AND split = 'test' AND score IS NOT NULL GROUP BY model
), pr AS (
  SELECT model, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM m
), w AS (
  SELECT model, CAST(floor(20000 * recall) AS BIGINT) AS caught,
         CASE WHEN precision <> 0 THEN CAST(greatest(floor(100000 * recall * 0.2 / precision), floor(20000 * recall)) AS BIGINT) ELSE 0 END AS flagged
  FROM pr
)
SELECT model, flagged, caught, 20000 - caught AS missed, flagged - caught AS false_alarms,
       flagged * 2 / 60 AS review_hours, CAST(greatest(1, floor(flagged * 2 / 60 / 8)) AS BIGINT) AS reviewers
FROM w
