-- Focal loss, cross-entropy and accuracy per scan model on labelled images.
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
SELECT model, count(*) AS n,
       avg(-pow(1 - probs[c.pos], 2) * ln(probs[c.pos] + 1e-9)) AS focal_loss,
       avg(-ln(probs[c.pos] + 1e-9)) AS cross_entropy,
       avg(CASE WHEN predicted_label = true_label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM lab JOIN classes c ON c.cls = lab.true_label GROUP BY model
