-- Weighted average of the last five scaled closes as next-day forecast, scored after the 80% training bars.
WITH kept AS (SELECT * FROM price_bars WHERE close IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id DESC) = 1),
i AS (SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS t,
             count(*) OVER (PARTITION BY ticker) AS n FROM kept),
mm AS (SELECT ticker, min(close) AS lo, max(close) - min(close) AS rng0 FROM i WHERE t < floor(0.8 * n) GROUP BY ticker),
s AS (SELECT i.*, lo, CASE WHEN rng0 = 0 THEN 1.0 ELSE rng0 END AS rng, (close - lo) / CASE WHEN rng0 = 0 THEN 1.0 ELSE rng0 END AS sv
      FROM i JOIN mm USING (ticker)),
f AS (
  SELECT *, (1 * coalesce(lag(sv, 5) OVER w, 0) + 2 * coalesce(lag(sv, 4) OVER w, 0) + 3 * coalesce(lag(sv, 3) OVER w, 0)
           + 4 * coalesce(lag(sv, 2) OVER w, 0) + 5 * coalesce(lag(sv, 1) OVER w, 0)) / 15 * rng + lo AS forecast
  FROM s WINDOW w AS (PARTITION BY ticker ORDER BY date)
), tg AS (
  SELECT *, sign(forecast - lag(forecast) OVER w) = sign(close - lag(close) OVER w) AS same_dir
  FROM f WHERE t >= floor(0.8 * n) + 1 WINDOW w AS (PARTITION BY ticker ORDER BY date)
), a AS (
  SELECT ticker, count(*) AS n_targets, sqrt(avg((close - forecast) * (close - forecast))) AS rmse, avg(abs(close - forecast)) AS mae,
         100 * avg(abs(close - forecast) / (abs(close) + 1e-8)) AS mape,
         100 * avg(CASE WHEN same_dir IS NULL THEN NULL WHEN same_dir THEN 1.0 ELSE 0.0 END) AS directional_accuracy
  FROM tg GROUP BY ticker
)
SELECT *, CASE WHEN mape < 2 THEN 'deploy' WHEN mape < 5 THEN 'supplementary' ELSE 'reject' END AS gate FROM a
