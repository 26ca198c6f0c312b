-- Per machine and clock hour over first arrivals: readings, means of non-NaN sensors, largest status.
WITH d AS (
  SELECT * FROM sensor_readings
  QUALIFY row_number() OVER (PARTITION BY machine_id, timestamp ORDER BY received_at, reading_id) = 1
)
SELECT machine_id, date_trunc('hour', timestamp) AS hour, count(*) AS n_readings,
       avg(CASE WHEN isnan(sensor_00) THEN NULL ELSE sensor_00 END) AS avg_sensor_00,
       avg(CASE WHEN isnan(sensor_01) THEN NULL ELSE sensor_01 END) AS avg_sensor_01,
       avg(CASE WHEN isnan(sensor_02) THEN NULL ELSE sensor_02 END) AS avg_sensor_02,
       avg(CASE WHEN isnan(sensor_03) THEN NULL ELSE sensor_03 END) AS avg_sensor_03,
       avg(CASE WHEN isnan(sensor_04) THEN NULL ELSE sensor_04 END) AS avg_sensor_04,
       CAST(max(machine_status) AS INTEGER) AS failing
FROM d GROUP BY machine_id, date_trunc('hour', timestamp)
