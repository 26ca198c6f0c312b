-- Confusion counts and cost at thresholds i/100, i = 5..95, for the costed tasks.
WITH costs(task, cost_fn, cost_fp) AS (VALUES ('failure', 10000.0, 500.0), ('readmission', 10.0, 1.0), ('churn', 500.0, 50.0)),
s AS (SELECT task, model, split, label, score FROM model_scores WHERE score IS NOT NULL AND task IN (SELECT task FROM costs)),
g AS (SELECT DISTINCT task, model, split FROM s),
grid AS (SELECT g.*, i / 100 AS threshold FROM g, range(5, 96) r(i)),
c AS (
  SELECT grid.task, grid.model, grid.split, grid.threshold,
         count(*) FILTER (WHERE s.score >= grid.threshold AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.score >= grid.threshold AND s.label <> 1) AS fp,
         count(*) FILTER (WHERE s.score < grid.threshold AND s.label = 1) AS fn,
         count(*) FILTER (WHERE s.score < grid.threshold AND s.label <> 1) AS tn
  FROM grid JOIN s ON s.task = grid.task AND s.model = grid.model AND s.split = grid.split
  GROUP BY grid.task, grid.model, grid.split, grid.threshold
)
SELECT c.task, c.model, c.split, c.threshold, tp, fp, fn, tn, (fn * cost_fn + fp * cost_fp)::DOUBLE AS cost
FROM c JOIN costs USING (task)
