-- Models ranked per task by validation AUC (pairwise), ties by model name, null AUC last.
WITH s AS (SELECT task, model, split, label, score FROM model_scores WHERE score IS NOT NULL),
auc AS (
  SELECT p.task, p.model, p.split,
         avg(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM s p JOIN s q ON p.task = q.task AND p.model = q.model AND p.split = q.split
  WHERE p.label = 1 AND q.label <> 1 GROUP BY p.task, p.model, p.split
), m AS (SELECT DISTINCT task, model FROM model_scores WHERE split IN ('validation', 'test')),
w AS (
  SELECT m.task, m.model,
         (SELECT auc FROM auc WHERE auc.task = m.task AND auc.model = m.model AND auc.split = 'validation') AS validation_auc,
         (SELECT auc FROM auc WHERE auc.task = m.task AND auc.model = m.model AND auc.split = 'test') AS test_auc
  FROM m
)
SELECT task, model, validation_auc, test_auc,
       CAST(row_number() OVER (PARTITION BY task ORDER BY validation_auc DESC NULLS LAST, model) AS INTEGER) AS rank,
       row_number() OVER (PARTITION BY task ORDER BY validation_auc DESC NULLS LAST, model) = 1 AS chosen
FROM w
