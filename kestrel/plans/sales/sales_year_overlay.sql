-- First two calendar years of each store side by side by day position within the year.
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
y AS (SELECT *, year(sale_date) AS yr FROM series),
yrs AS (SELECT store_id, yr, row_number() OVER (PARTITION BY store_id ORDER BY yr) AS yi FROM (SELECT DISTINCT store_id, yr FROM y)),
two AS (SELECT store_id, max(yr) FILTER (WHERE yi = 1) AS y1, max(yr) FILTER (WHERE yi = 2) AS y2
        FROM yrs GROUP BY store_id HAVING count(*) >= 2),
p AS (
  SELECT y.store_id, yrs.yi, y.sales, row_number() OVER (PARTITION BY y.store_id, y.yr ORDER BY y.sale_date) AS position
  FROM y JOIN yrs USING (store_id, yr) WHERE yrs.yi <= 2
), pos AS (SELECT DISTINCT store_id, position FROM p WHERE store_id IN (SELECT store_id FROM two))
SELECT pos.store_id, CAST(pos.position AS INTEGER) AS position, CAST(two.y1 AS INTEGER) AS year1, a.sales AS value1,
       CAST(two.y2 AS INTEGER) AS year2, b.sales AS value2
FROM pos JOIN two USING (store_id)
LEFT JOIN p a ON a.store_id = pos.store_id AND a.position = pos.position AND a.yi = 1
LEFT JOIN p b ON b.store_id = pos.store_id AND b.position = pos.position AND b.yi = 2
