-- Cheapest validation threshold per costed task and model; its test cost against threshold 0.5.
WITH costs(task, cost_fn, cost_fp) AS (VALUES ('failure', 10000.0, 500.0), ('readmission', 10.0, 1.0), ('churn', 500.0, 50.0)),
s AS (SELECT task, model, split, label, score FROM model_scores WHERE score IS NOT NULL AND task IN (SELECT task FROM costs)),
g AS (SELECT DISTINCT task, model, split FROM s),
grid AS (SELECT g.*, i / 100 AS threshold FROM g, range(5, 96) r(i)),
sweep AS (
  SELECT grid.task, grid.model, grid.split, grid.threshold,
         (count(*) FILTER (WHERE s.score < grid.threshold AND s.label = 1)) * max(cost_fn)
       + (count(*) FILTER (WHERE s.score >= grid.threshold AND s.label <> 1)) * max(cost_fp) AS cost
  FROM grid JOIN s ON s.task = grid.task AND s.model = grid.model AND s.split = grid.split
  JOIN costs ON costs.task = grid.task
  GROUP BY grid.task, grid.model, grid.split, grid.threshold
), best AS (
  SELECT task, model, arg_min(threshold, (cost, threshold)) AS threshold
  FROM sweep WHERE split = 'validation' GROUP BY task, model
)
SELECT b.task, b.model, b.threshold, t.cost::DOUBLE AS test_cost, z.cost::DOUBLE AS base_cost,
       (z.cost - t.cost)::DOUBLE AS saving, 100 * (z.cost - t.cost) / greatest(z.cost, 1.0) AS saving_pct
FROM best b
LEFT JOIN sweep t ON t.task = b.task AND t.model = b.model AND t.split = 'test' AND t.threshold = b.threshold
LEFT JOIN sweep z ON z.task = b.task AND z.model = b.model AND z.split = 'test' AND z.threshold = 0.5
