-- Centred 30-day rolling mean and sample deviation, null unless all 30 days exist.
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
)
SELECT store_id, sale_date, sales,
       CASE WHEN count(*) OVER w = 30 THEN avg(sales) OVER w END AS roll_mean,
       CASE WHEN count(*) OVER w = 30 THEN stddev_samp(sales) OVER w END AS roll_std
FROM series WINDOW w AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)
