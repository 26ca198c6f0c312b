-- Engagement quartiles, whiskers within 1.5 IQR and outlier counts per label.
WITH q AS (
  SELECT label, count(*) AS n, quantile_cont(engagement, 0.25) AS q1, quantile_cont(engagement, 0.5) AS median,
         quantile_cont(engagement, 0.75) AS q3
  FROM posts GROUP BY label
), f AS (SELECT *, q3 - q1 AS iqr FROM q),
w AS (
  SELECT f.label, min(p.engagement) FILTER (WHERE p.engagement >= f.q1 - 1.5 * f.iqr) AS whisker_low,
         max(p.engagement) FILTER (WHERE p.engagement <= f.q3 + 1.5 * f.iqr) AS whisker_high
  FROM f JOIN posts p ON p.label IS NOT DISTINCT FROM f.label GROUP BY f.label
)
SELECT f.label, f.n, f.q1, f.median, f.q3, f.iqr, CAST(w.whisker_low AS DOUBLE) AS whisker_low, CAST(w.whisker_high AS DOUBLE) AS whisker_high,
       (SELECT count(*) FROM posts p WHERE p.label IS NOT DISTINCT FROM f.label AND (p.engagement < w.whisker_low OR p.engagement > w.whisker_high)) AS n_outliers
FROM f JOIN w ON w.label IS NOT DISTINCT FROM f.label
