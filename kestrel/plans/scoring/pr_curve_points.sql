-- Precision-recall point per distinct score, with the group's prevalence.
WITH s AS (SELECT task, model, split, label, score FROM model_scores WHERE score IS NOT NULL),
t AS (SELECT DISTINCT task, model, split, score AS threshold FROM s),
tot AS (SELECT task, model, split, count(*) FILTER (WHERE label = 1) AS p, count(*) AS n
        FROM s GROUP BY task, model, split),
hit AS (
  SELECT t.task, t.model, t.split, t.threshold,
         count(*) FILTER (WHERE s.label = 1) AS hits, count(*) AS flagged
  FROM t JOIN s ON s.task = t.task AND s.model = t.model AND s.split = t.split AND s.score >= t.threshold
  GROUP BY t.task, t.model, t.split, t.threshold
)
SELECT hit.task, hit.model, hit.split, hit.threshold,
       hits / flagged AS precision,
       CASE WHEN tot.p > 0 THEN hits / tot.p END AS recall,
       tot.p / tot.n AS prevalence
FROM hit JOIN tot USING (task, model, split)
