-- ROC point per distinct score: share of positives and of negatives scoring at or above it.
WITH s AS (SELECT task, model, split, label, score FROM model_scores WHERE score IS NOT NULL),
t AS (SELECT DISTINCT task, model, split, score AS threshold FROM s),
tot AS (SELECT task, model, split, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS q
        FROM s GROUP BY task, model, split)
SELECT t.task, t.model, t.split, t.threshold,
       CASE WHEN tot.q > 0 THEN (SELECT count(*) FROM s WHERE s.task = t.task AND s.model = t.model AND s.split = t.split
                                  AND s.label <> 1 AND s.score >= t.threshold) / tot.q END AS fpr,
       CASE WHEN tot.p > 0 THEN (SELECT count(*) FROM s WHERE s.task = t.task AND s.model = t.model AND s.split = t.split
                                  AND s.label = 1 AND s.score >= t.threshold) / tot.p END AS tpr
FROM t JOIN tot USING (task, model, split)
