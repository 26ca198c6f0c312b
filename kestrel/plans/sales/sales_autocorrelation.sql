-- Autocorrelation to lag 40 about the series mean, with Bartlett bands.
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
st AS (SELECT store_id, avg(sales) AS m, count(*) AS n FROM series GROUP BY store_id),
c AS (SELECT s.store_id, row_number() OVER (PARTITION BY s.store_id ORDER BY sale_date) - 1 AS t, s.sales - st.m AS d
      FROM series s JOIN st USING (store_id)),
lags AS (SELECT store_id, n, k FROM st, range(0, 41) r(k) WHERE k <= n - 1),
sums AS (
  SELECT l.store_id, l.k, l.n, sum(a.d * b.d) AS s
  FROM lags l JOIN c a ON a.store_id = l.store_id JOIN c b ON b.store_id = l.store_id AND b.t = a.t + l.k
  GROUP BY l.store_id, l.k, l.n
), acf AS (
  SELECT s1.store_id, s1.k, s1.n, CASE WHEN s0.s <> 0 THEN s1.s / s0.s END AS acf
  FROM sums s1 JOIN sums s0 ON s0.store_id = s1.store_id AND s0.k = 0
)
SELECT store_id, CAST(k AS INTEGER) AS lag, acf,
       CASE WHEN k >= 1 THEN 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN k >= 1 THEN acf * acf ELSE 0 END)
            OVER (PARTITION BY store_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM acf
