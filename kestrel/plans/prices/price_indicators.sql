-- Daily returns, moving averages, annualised volatility and rebased index per ticker.
WITH kept AS (SELECT * FROM price_bars QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id DESC) = 1),
c AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cc FROM kept),
r AS (SELECT *, CASE WHEN lag(cc) OVER (PARTITION BY ticker ORDER BY date) <> 0 THEN cc / lag(cc) OVER (PARTITION BY ticker ORDER BY date) - 1 END AS ret FROM c),
ind AS (
  SELECT ticker, date, close, ret,
    CASE WHEN count(cc) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN avg(cc) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma_20,
    CASE WHEN count(cc) OVER (w ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) = 60 THEN avg(cc) OVER (w ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS ma_60,
    CASE WHEN count(ret) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN stddev_samp(ret) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) * sqrt(252) * 100 END AS vol_20,
    CASE WHEN count(ret) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp(ret) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(252) * 100 END AS vol_30,
    CASE WHEN count(ret) OVER (w ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) = 60 THEN stddev_samp(ret) OVER (w ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) * sqrt(252) * 100 END AS vol_60,
    100 * cc / first_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS rebased
  FROM r WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT * FROM ind
