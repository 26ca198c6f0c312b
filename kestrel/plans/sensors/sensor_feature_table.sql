-- Rolling, difference and lag features per machine, hour and sensor from the hourly table.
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
),
long_h AS (
  SELECT machine_id, timestamp, machine_status, sensor, value
  FROM hourly UNPIVOT INCLUDE NULLS (value FOR sensor IN (sensor_00, sensor_01, sensor_02, sensor_03, sensor_04))
), w AS (
  SELECT *,
    row_number() OVER o AS i,
    avg(value) OVER (o ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS m6,
    avg(value) OVER (o ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS m24,
    stddev_samp(value) OVER (o ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS s6,
    count(*) OVER (o ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS c6,
    lag(value, 1) OVER o AS l1, lag(value, 3) OVER o AS l3, lag(value, 6) OVER o AS l6,
    lag(value, 12) OVER o AS l12, lag(value, 24) OVER o AS l24,
    first_value(value) OVER o AS v0
  FROM long_h WINDOW o AS (PARTITION BY machine_id, sensor ORDER BY timestamp)
)
SELECT machine_id, timestamp, sensor, value,
  CASE WHEN value IS NOT NULL THEN m6 END AS mean_6,
  CASE WHEN value IS NOT NULL THEN m24 END AS mean_24,
  CASE WHEN value IS NOT NULL THEN (CASE WHEN c6 = 1 THEN 0.0 ELSE s6 END) END AS std_6,
  CASE WHEN value IS NOT NULL THEN (CASE WHEN i = 1 THEN 0.0 ELSE value - l1 END) END AS diff_1,
  CASE WHEN value IS NOT NULL THEN (CASE WHEN i > 1 THEN l1 ELSE v0 END) END AS lag_1,
  CASE WHEN value IS NOT NULL THEN (CASE WHEN i > 3 THEN l3 ELSE v0 END) END AS lag_3,
  CASE WHEN value IS NOT NULL THEN (CASE WHEN i > 6 THEN l6 ELSE v0 END) END AS lag_6,
  CASE WHEN value IS NOT NULL THEN (CASE WHEN i > 12 THEN l12 ELSE v0 END) END AS lag_12,
  CASE WHEN value IS NOT NULL THEN (CASE WHEN i > 24 THEN l24 ELSE v0 END) END AS lag_24,
  machine_status
FROM w
