-- Top 25 boosting churn scores with tier and contact flag at the tuned validation threshold.
WITH s AS (SELECT subject_id, label, score, split FROM model_scores
           WHERE task = 'churn' AND model = 'boosting' AND score IS NOT NULL),
grid AS (SELECT i / 100 AS threshold FROM range(5, 96) r(i)),
val AS (
  SELECT threshold, count(*) FILTER (WHERE score < threshold AND label = 1) * 500.0
                  + count(*) FILTER (WHERE score >= threshold AND label <> 1) * 50.0 AS cost
  FROM grid, (SELECT * FROM s WHERE split = 'validation') v GROUP BY threshold
), th AS (SELECT arg_min(threshold, (cost, threshold)) AS t FROM val)
SELECT CAST(row_number() OVER (ORDER BY round_even(score, 4) DESC, subject_id) AS INTEGER) AS rank,
       subject_id, round_even(score, 4) AS churn_prob,
       CASE WHEN score > 0 AND score <= 0.33 THEN 'Low' WHEN score > 0.33 AND score <= 0.66 THEN 'Medium'
            WHEN score > 0.66 AND score <= 1 THEN 'High' END AS risk_tier,
       CAST(coalesce(score >= (SELECT t FROM th), false) AS INTEGER) AS contact_flag
FROM s ORDER BY round_even(score, 4) DESC, subject_id LIMIT 25
