-- Five-day weighted moving average scored on each store's last min(60, n - 1) days.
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
idx AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY sale_date) - 1 AS t,
         count(*) OVER (PARTITION BY store_id) AS n, count(sales) OVER (PARTITION BY store_id) AS k
  FROM series
), f AS (
  SELECT *, (1 * coalesce(lag(sales, 5) OVER w, 0) + 2 * coalesce(lag(sales, 4) OVER w, 0) + 3 * coalesce(lag(sales, 3) OVER w, 0)
           + 4 * coalesce(lag(sales, 2) OVER w, 0) + 5 * coalesce(lag(sales, 1) OVER w, 0)) / 15 AS forecast
  FROM idx WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)
)
SELECT store_id, count(e) AS n_days, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, 100 * avg(CASE WHEN sales > 1 THEN abs(e) / sales END) AS mape
FROM (SELECT *, CASE WHEN t >= n - least(60, n - 1) THEN sales - forecast END AS e FROM f WHERE k > 0) GROUP BY store_id
