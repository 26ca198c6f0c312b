-- Additive decomposition, period 7: centred trend with least-squares ends, centred phase means, residual.
WITH d AS (SELECT store_id, sale_date, sum(sales) AS sales FROM daily_sales GROUP BY store_id, sale_date),
b AS (SELECT store_id, min(sale_date) AS lo, max(sale_date) AS hi FROM d GROUP BY store_id),
g AS (SELECT store_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM b),
j AS (SELECT g.store_id, g.sale_date, d.sales, datediff('day', DATE '1970-01-01', g.sale_date) AS p
      FROM g LEFT JOIN d USING (store_id, sale_date)),
nb AS (
  SELECT *,
    last_value(CASE WHEN sales IS NOT NULL THEN sales END IGNORE NULLS) OVER wa AS pv,
    last_value(CASE WHEN sales IS NOT NULL THEN p END IGNORE NULLS) OVER wa AS pp,
    first_value(CASE WHEN sales IS NOT NULL THEN sales END IGNORE NULLS) OVER wb AS nv,
    first_value(CASE WHEN sales IS NOT NULL THEN p END IGNORE NULLS) OVER wb AS np
  FROM j
  WINDOW wa AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wb AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), series AS (
  SELECT store_id, sale_date,
         CASE WHEN sales IS NOT NULL THEN sales
              WHEN pv IS NOT NULL AND nv IS NOT NULL THEN (nv - pv) / (np - pp) * (p - pp) + pv
              WHEN pv IS NOT NULL THEN pv ELSE nv END AS sales
  FROM nb
),
i AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY sale_date) - 1 AS t,
             count(*) OVER (PARTITION BY store_id) AS n FROM series),
ma AS (
  SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(sales) OVER w END AS ma
  FROM i WHERE n >= 14 WINDOW w AS (PARTITION BY store_id ORDER BY t ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), fit AS (
  SELECT store_id,
         regr_slope(ma, t) FILTER (WHERE t BETWEEN 3 AND 9) AS hs, regr_intercept(ma, t) FILTER (WHERE t BETWEEN 3 AND 9) AS hi,
         regr_slope(ma, t) FILTER (WHERE t BETWEEN n - 10 AND n - 4) AS ts, regr_intercept(ma, t) FILTER (WHERE t BETWEEN n - 10 AND n - 4) AS ti
  FROM ma GROUP BY store_id
), tr AS (
  SELECT ma.*, CASE WHEN t < 3 THEN hi + hs * t WHEN t > n - 4 THEN ti + ts * t ELSE ma END AS trend
  FROM ma JOIN fit USING (store_id)
), ph AS (SELECT store_id, t % 7 AS phase, avg(sales - trend) AS pm FROM tr GROUP BY store_id, t % 7),
gm AS (SELECT store_id, avg(pm) AS g FROM ph GROUP BY store_id)
SELECT tr.store_id, tr.sale_date, tr.sales AS observed, tr.trend, ph.pm - gm.g AS seasonal, tr.sales - tr.trend - (ph.pm - gm.g) AS resid
FROM tr JOIN ph ON ph.store_id = tr.store_id AND ph.phase = tr.t % 7 JOIN gm ON gm.store_id = tr.store_id
