-- Daily fleet projection (100,000 sensors x 24 hours) of test failure scores per threshold.
WITH s AS (SELECT model, label, score FROM model_scores WHERE task = 'failure' AND split = 'test' AND score IS NOT NULL),
grid AS (SELECT DISTINCT model, i / 100 AS threshold FROM s, range(5, 96) r(i)),
c AS (
  SELECT grid.model, grid.threshold, count(*) AS n,
         count(*) FILTER (WHERE s.score >= grid.threshold AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.score >= grid.threshold AND s.label <> 1) AS fp,
         count(*) FILTER (WHERE s.score < grid.threshold AND s.label = 1) AS fn
  FROM grid JOIN s USING (model) GROUP BY grid.model, grid.threshold
), r AS (
  SELECT model, threshold,
         CAST(round_even(fn / n * 2400000, 0) AS BIGINT) AS daily_fn,
         CAST(round_even(fp / n * 2400000, 0) AS BIGINT) AS daily_fp,
         CAST(round_even(fn / n * 2400000 * 10000 + fp / n * 2400000 * 500, 0) AS BIGINT) AS daily_cost,
         round_even(CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END, 4) AS f1
  FROM c
)
SELECT *, row_number() OVER (PARTITION BY model ORDER BY daily_cost, threshold) = 1 AS min_cost,
          row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold) = 1 AS max_f1
FROM r
