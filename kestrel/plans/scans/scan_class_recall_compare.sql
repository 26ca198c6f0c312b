-- Recall of each class under both scanners, the better one, and each scanner's weakest class.
WITH latest AS (
  SELECT image_id, model, arg_max_null(probs, (scored_at, prediction_id)) AS probs
  FROM scan_predictions GROUP BY image_id, model
), scored AS (
  SELECT l.image_id, l.model, l.probs, list_max(l.probs) AS confidence,
         ['normal', 'benign', 'inflammatory', 'malignant', 'artifact'][list_position(l.probs, list_max(l.probs))] AS predicted_label
  FROM latest l WHERE l.probs IS NOT NULL
), triage AS (
  SELECT s.image_id, s.model, s.predicted_label, s.confidence,
         CASE WHEN s.predicted_label = 'malignant' THEN 'review' WHEN s.confidence >= 0.85 THEN 'automatic'
              WHEN s.confidence >= 0.5 THEN 'review' ELSE 'reject' END AS tier,
         i.label AS true_label, s.probs, i.hospital, i.image_quality
  FROM scored s LEFT JOIN scan_images i USING (image_id)
), lab AS (SELECT * FROM triage WHERE true_label IS NOT NULL),
classes(cls, pos) AS (VALUES ('normal', 1), ('benign', 2), ('inflammatory', 3), ('malignant', 4), ('artifact', 5)),
cm AS (
  SELECT m.model, a.cls AS actual, p.cls AS predicted,
         (SELECT count(*) FROM lab WHERE lab.model = m.model AND lab.true_label = a.cls AND lab.predicted_label = p.cls) AS count
  FROM (SELECT DISTINCT model FROM lab) m, classes a, classes p
), per AS (
  SELECT model, actual AS class,
         sum(count) AS support, sum(count) FILTER (WHERE actual = predicted) AS tp,
         (SELECT sum(c2.count) FROM cm c2 WHERE c2.model = cm.model AND c2.predicted = cm.actual) AS n_pred
  FROM cm GROUP BY model, actual
), per2 AS (
  SELECT model, class, CASE WHEN n_pred = 0 THEN 0.0 ELSE tp / n_pred END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support, tp FROM per
), per3 AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM per2),
report AS (
  SELECT model, class, precision, recall, f1, support FROM per3
  UNION ALL SELECT model, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support) FROM per3 GROUP BY model
  UNION ALL SELECT model, 'weighted_avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                   sum(f1 * support) / sum(support), sum(support) FROM per3 GROUP BY model
  UNION ALL SELECT model, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM per3 GROUP BY model
)
, w AS (
  SELECT c.cls AS class, c.pos,
         (SELECT recall FROM report r WHERE r.model = 'scanner_v1' AND r.class = c.cls) AS recall_v1,
         (SELECT recall FROM report r WHERE r.model = 'scanner_v2' AND r.class = c.cls) AS recall_v2
  FROM classes c
)
SELECT class, recall_v1, recall_v2,
       CASE WHEN recall_v1 > recall_v2 THEN 'scanner_v1' WHEN recall_v2 > recall_v1 THEN 'scanner_v2'
            WHEN recall_v1 = recall_v2 THEN 'tie' END AS better,
       row_number() OVER (ORDER BY recall_v1 NULLS LAST, pos) = 1 AS weakest_v1,
       row_number() OVER (ORDER BY recall_v2 NULLS LAST, pos) = 1 AS weakest_v2
FROM w
