-- Classification metrics per task, model and split; AUC by counting every positive/negative pair.
WITH s AS (
  SELECT task, model, split, label, score FROM model_scores WHERE score IS NOT NULL
), conf AS (
  SELECT task, model, split, count(*) AS n,
         count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
         count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
         count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn,
         count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn,
         -avg(CASE WHEN label = 1 THEN ln(score + 1e-9) ELSE ln(1 - score + 1e-9) END) AS log_loss
  FROM s GROUP BY task, model, split
), pairs AS (
  SELECT p.task, p.model, p.split,
         avg(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM s p JOIN s q ON p.task = q.task AND p.model = q.model AND p.split = q.split
  WHERE p.label = 1 AND q.label <> 1
  GROUP BY p.task, p.model, p.split
), d AS (
  SELECT task, model, split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS cnt
  FROM s GROUP BY task, model, split, score
), c AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(cnt) OVER w AS cum_cnt,
         sum(pos) OVER (PARTITION BY task, model, split) AS all_pos
  FROM d WINDOW w AS (PARTITION BY task, model, split ORDER BY score DESC)
), ap AS (
  SELECT task, model, split,
         CASE WHEN max(all_pos) > 0 THEN sum((pos / all_pos) * (cum_pos / cum_cnt)) END AS average_precision
  FROM c GROUP BY task, model, split
)
SELECT conf.task, conf.model, conf.split, n, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       pairs.auc, ap.average_precision, log_loss
FROM conf
LEFT JOIN pairs USING (task, model, split)
LEFT JOIN ap USING (task, model, split)
