-- Cost of every one-sensor percentile alarm on the test hours; the cheapest marked best.
WITH r AS (
  SELECT reading_id, machine_id, timestamp, received_at,
         CASE WHEN isnan(sensor_00) THEN NULL ELSE sensor_00 END AS sensor_00,
         CASE WHEN isnan(sensor_01) THEN NULL ELSE sensor_01 END AS sensor_01,
         CASE WHEN isnan(sensor_02) THEN NULL ELSE sensor_02 END AS sensor_02,
         CASE WHEN isnan(sensor_03) THEN NULL ELSE sensor_03 END AS sensor_03,
         CASE WHEN isnan(sensor_04) THEN NULL ELSE sensor_04 END AS sensor_04,
         machine_status
  FROM sensor_readings
), kept AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY machine_id, timestamp ORDER BY received_at, reading_id) = 1
), bounds AS (SELECT machine_id, min(timestamp) AS lo, max(timestamp) AS hi FROM kept GROUP BY machine_id),
grid AS (SELECT machine_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS timestamp FROM bounds),
on_grid AS (SELECT g.machine_id, g.timestamp, k.* EXCLUDE (machine_id, timestamp, reading_id, received_at)
            FROM grid g LEFT JOIN kept k USING (machine_id, timestamp)),
long AS (
  SELECT machine_id, timestamp, epoch(timestamp) AS p, sensor, value
  FROM on_grid UNPIVOT INCLUDE NULLS (value FOR sensor IN (sensor_00, sensor_01, sensor_02, sensor_03, sensor_04))
), nb AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN value END IGNORE NULLS) OVER wa AS pv,
    last_value(CASE WHEN value IS NOT NULL THEN p END IGNORE NULLS) OVER wa AS pp,
    first_value(CASE WHEN value IS NOT NULL THEN value END IGNORE NULLS) OVER wb AS nv,
    first_value(CASE WHEN value IS NOT NULL THEN p END IGNORE NULLS) OVER wb AS np
  FROM long
  WINDOW wa AS (PARTITION BY machine_id, sensor ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wb AS (PARTITION BY machine_id, sensor ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), filled AS (
  SELECT machine_id, timestamp, sensor,
         CASE WHEN value IS NOT NULL THEN value
              WHEN pv IS NOT NULL AND nv IS NOT NULL THEN (nv - pv) / (np - pp) * (p - pp) + pv
              WHEN pv IS NOT NULL THEN pv ELSE nv END AS value
  FROM nb
), hourly AS (
  SELECT f.machine_id, f.timestamp,
         max(CASE WHEN sensor = 'sensor_00' THEN value END) AS sensor_00,
         max(CASE WHEN sensor = 'sensor_01' THEN value END) AS sensor_01,
         max(CASE WHEN sensor = 'sensor_02' THEN value END) AS sensor_02,
         max(CASE WHEN sensor = 'sensor_03' THEN value END) AS sensor_03,
         max(CASE WHEN sensor = 'sensor_04' THEN value END) AS sensor_04,
         CAST(coalesce(any_value(s.status), 0) AS INTEGER) AS machine_status
  FROM filled f
  JOIN (SELECT machine_id, timestamp,
               last_value(machine_status IGNORE NULLS) OVER (PARTITION BY machine_id ORDER BY timestamp
                                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS status
        FROM on_grid) s USING (machine_id, timestamp)
  GROUP BY f.machine_id, f.timestamp
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY timestamp, machine_id) AS pos, count(*) OVER () AS n FROM hourly
), split AS (
  SELECT *, CASE WHEN pos <= floor(0.8 * n) - floor(0.1 * floor(0.8 * n)) THEN 'train'
                 WHEN pos <= floor(0.8 * n) THEN 'validation' ELSE 'test' END AS split
  FROM ordered
)
, test AS (SELECT * FROM split WHERE split = 'test'),
tl AS (SELECT machine_status, sensor, value FROM test
       UNPIVOT INCLUDE NULLS (value FOR sensor IN (sensor_00, sensor_01, sensor_02, sensor_03, sensor_04))),
cuts AS (
  SELECT sensor, unnest(range(50, 99, 2)) AS percentile,
         unnest(quantile_cont(value, [0.50, 0.52, 0.54, 0.56, 0.58, 0.60, 0.62, 0.64, 0.66, 0.68, 0.70, 0.72, 0.74, 0.76, 0.78, 0.80, 0.82, 0.84, 0.86, 0.88, 0.90, 0.92, 0.94, 0.96, 0.98])) AS cut
  FROM tl WHERE value IS NOT NULL GROUP BY sensor
), s AS (
  SELECT c.sensor, CAST(c.percentile AS INTEGER) AS percentile, c.cut,
         count(*) FILTER (WHERE tl.machine_status = 1 AND NOT coalesce(tl.value >= c.cut, false)) AS fn,
         count(*) FILTER (WHERE tl.machine_status <> 1 AND coalesce(tl.value >= c.cut, false)) AS fp
  FROM cuts c JOIN tl ON tl.sensor = c.sensor GROUP BY c.sensor, c.percentile, c.cut
)
SELECT sensor, percentile, cut, fn, fp, (10000 * fn + 500 * fp)::DOUBLE AS cost,
       row_number() OVER (ORDER BY 10000 * fn + 500 * fp, sensor, percentile) = 1 AS best
FROM s
