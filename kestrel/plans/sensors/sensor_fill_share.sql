-- Observed versus filled hours per machine and sensor on the hourly grid of first arrivals.
WITH r AS (
  SELECT machine_id, timestamp, received_at, reading_id,
         CASE WHEN isnan(sensor_00) THEN NULL ELSE sensor_00 END AS sensor_00,
         CASE WHEN isnan(sensor_01) THEN NULL ELSE sensor_01 END AS sensor_01,
         CASE WHEN isnan(sensor_02) THEN NULL ELSE sensor_02 END AS sensor_02,
         CASE WHEN isnan(sensor_03) THEN NULL ELSE sensor_03 END AS sensor_03,
         CASE WHEN isnan(sensor_04) THEN NULL ELSE sensor_04 END AS sensor_04
  FROM sensor_readings
), kept AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY machine_id, timestamp ORDER BY received_at, reading_id) = 1
), bounds AS (SELECT machine_id, min(timestamp) AS lo, max(timestamp) AS hi FROM kept GROUP BY machine_id),
grid AS (SELECT machine_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS timestamp FROM bounds),
g AS (SELECT grid.machine_id, k.sensor_00, k.sensor_01, k.sensor_02, k.sensor_03, k.sensor_04 FROM grid LEFT JOIN kept k USING (machine_id, timestamp)),
long AS (SELECT machine_id, sensor, value FROM g UNPIVOT INCLUDE NULLS (value FOR sensor IN (sensor_00, sensor_01, sensor_02, sensor_03, sensor_04)))
SELECT machine_id, sensor, count(*) AS grid_hours, count(value) AS observed_hours, count(*) - count(value) AS filled_hours,
       (count(*) - count(value)) / count(*) AS filled_share
FROM long GROUP BY machine_id, sensor
