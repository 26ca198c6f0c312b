-- Contact counts at the tuned threshold and the tier mix of the top 25 boosting churn scores.
WITH s AS (SELECT subject_id, label, score, split FROM model_scores
           WHERE task = 'churn' AND model = 'boosting' AND score IS NOT NULL),
grid AS (SELECT i / 100 AS threshold FROM range(5, 96) r(i)),
val AS (
  SELECT threshold, count(*) FILTER (WHERE score < threshold AND label = 1) * 500.0
                  + count(*) FILTER (WHERE score >= threshold AND label <> 1) * 50.0 AS cost
  FROM grid, (SELECT * FROM s WHERE split = 'validation') v GROUP BY threshold
), th AS (SELECT arg_min(threshold, (cost, threshold)) AS t FROM val),
top AS (
  SELECT CASE WHEN score > 0 AND score <= 0.33 THEN 'Low' WHEN score > 0.33 AND score <= 0.66 THEN 'Medium'
              WHEN score > 0.66 AND score <= 1 THEN 'High' END AS tier
  FROM s ORDER BY round_even(score, 4) DESC, subject_id LIMIT 25
), tiers(tier) AS (VALUES ('Low'), ('Medium'), ('High'))
SELECT 'ALL' AS tier, count(*) AS n_customers, count(*) FILTER (WHERE score >= (SELECT t FROM th)) AS n_contact,
       count(*) FILTER (WHERE score >= (SELECT t FROM th)) / count(*) AS share_contact,
       (SELECT count(*) FROM top) AS top25
FROM s
UNION ALL
SELECT tiers.tier, NULL, NULL, NULL, (SELECT count(*) FROM top WHERE top.tier = tiers.tier) FROM tiers
