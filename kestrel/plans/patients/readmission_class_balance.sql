-- Label mix per department and overall over rows with a 0/1 label.
WITH r AS (SELECT department, readmitted_30d AS y FROM patient_admissions WHERE readmitted_30d IN (0, 1)),
g AS (
  SELECT department, count(*) AS n, count(*) FILTER (WHERE y = 1) AS positives FROM r GROUP BY department
  UNION ALL
  SELECT 'ALL', count(*), count(*) FILTER (WHERE y = 1) FROM r
)
SELECT department, n, positives, positives / n AS positive_rate,
       CASE WHEN positives > 0 AND n - positives > 0 THEN greatest(positives, n - positives) / least(positives, n - positives) END AS imbalance
FROM g
