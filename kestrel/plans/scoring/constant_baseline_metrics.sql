-- Always predicting negative, each subject once with its largest label.
WITH subj AS (SELECT task, split, subject_id, max(label) AS label FROM model_scores GROUP BY task, split, subject_id)
SELECT task, split, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives,
       (count(*) - count(*) FILTER (WHERE label = 1)) / count(*) AS accuracy,
       count(*) - count(*) FILTER (WHERE label = 1) AS tn,
       count(*) FILTER (WHERE label = 1) AS fn,
       0.0::DOUBLE AS precision, 0.0::DOUBLE AS recall, 0.0::DOUBLE AS f1
FROM subj GROUP BY task, split
