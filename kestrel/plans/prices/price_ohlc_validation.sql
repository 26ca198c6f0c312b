-- Failing rows per ticker for the six bar rules, in bar_id order; nulls fail, open unchecked.
WITH o AS (SELECT *, lag(date) OVER (PARTITION BY ticker ORDER BY bar_id) AS prev_date FROM price_bars),
a AS (
  SELECT ticker, count(*) AS n_rows,
    count(*) FILTER (WHERE NOT coalesce(high >= low, false)) AS high_ge_low,
    count(*) FILTER (WHERE NOT coalesce(high >= close, false)) AS high_ge_close,
    count(*) FILTER (WHERE NOT coalesce(low <= close, false)) AS low_le_close,
    count(*) FILTER (WHERE NOT coalesce(volume > 0, false)) AS volume_positive,
    count(*) FILTER (WHERE prev_date IS NOT NULL AND NOT (date > prev_date)) AS dates_ascending,
    count(*) - count(DISTINCT date) AS dates_unique
  FROM o GROUP BY ticker
)
SELECT *, high_ge_low + high_ge_close + low_le_close + volume_positive + dates_ascending + dates_unique = 0 AS passed FROM a
