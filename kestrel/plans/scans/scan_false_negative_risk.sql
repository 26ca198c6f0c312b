-- Dangerous scans passed automatically, per model and tier, over labelled images.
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
classes(cls, pos) AS (VALUES ('normal', 1), ('benign', 2), ('inflammatory', 3), ('malignant', 4), ('artifact', 5))
SELECT model, tier, n_images, n_malignant, missed_malignant,
       CASE WHEN n_malignant > 0 THEN missed_malignant / n_malignant END AS miss_rate
FROM (
  SELECT m.model, t.tier,
         (SELECT count(*) FROM lab WHERE lab.model = m.model AND lab.tier = t.tier) AS n_images,
         (SELECT count(*) FROM lab WHERE lab.model = m.model AND lab.tier = t.tier AND true_label = 'malignant') AS n_malignant,
         (SELECT count(*) FROM lab WHERE lab.model = m.model AND lab.tier = t.tier AND true_label = 'malignant'
                                     AND predicted_label <> 'malignant' AND lab.tier = 'automatic') AS missed_malignant
  FROM (SELECT DISTINCT model FROM lab) m, (VALUES ('automatic'), ('review'), ('reject')) t(tier)
)
