-- Label mix and per-class recall by hospital and by image quality for each scan model.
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
, g AS (
  SELECT 'hospital' AS group_type, hospital AS "group", model, true_label, predicted_label FROM lab
  UNION ALL
  SELECT 'image_quality', coalesce(image_quality, 'unknown'), model, true_label, predicted_label FROM lab
), sizes AS (SELECT group_type, "group", model, count(*) AS n FROM g GROUP BY ALL)
SELECT group_type, "group", model, class, support, support / n AS share, CASE WHEN support > 0 THEN hits / support END AS recall
FROM (
  SELECT s.group_type, s."group", s.model, c.cls AS class, s.n,
         (SELECT count(*) FROM g WHERE g.group_type = s.group_type AND g."group" = s."group" AND g.model = s.model AND g.true_label = c.cls) AS support,
         (SELECT count(*) FROM g WHERE g.group_type = s.group_type AND g."group" = s."group" AND g.model = s.model
                                  AND g.true_label = c.cls AND g.predicted_label = c.cls) AS hits
  FROM sizes s, classes c
)
