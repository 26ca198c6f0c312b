-- Per-machine audit of raw readings: nulls, duplicate timestamps, failure share, cadence, flat sensors.
WITH r AS (
  SELECT machine_id, timestamp,
         CASE WHEN isnan(sensor_00) THEN NULL ELSE sensor_00 END AS sensor_00,
         CASE WHEN isnan(sensor_01) THEN NULL ELSE sensor_01 END AS sensor_01,
         CASE WHEN isnan(sensor_02) THEN NULL ELSE sensor_02 END AS sensor_02,
         CASE WHEN isnan(sensor_03) THEN NULL ELSE sensor_03 END AS sensor_03,
         CASE WHEN isnan(sensor_04) THEN NULL ELSE sensor_04 END AS sensor_04,
         machine_status
  FROM sensor_readings
), cells AS (
  SELECT machine_id, col, v FROM (SELECT machine_id, sensor_00, sensor_01, sensor_02, sensor_03, sensor_04,
                                         CAST(machine_status AS DOUBLE) AS machine_status FROM r)
  UNPIVOT INCLUDE NULLS (v FOR col IN (sensor_00, sensor_01, sensor_02, sensor_03, sensor_04, machine_status))
), gaps AS (
  SELECT machine_id, epoch(timestamp) - epoch(lag(timestamp) OVER (PARTITION BY machine_id ORDER BY timestamp)) AS gap FROM r
), gc AS (SELECT machine_id, gap, count(*) AS k FROM gaps WHERE gap IS NOT NULL GROUP BY machine_id, gap),
cad AS (
  SELECT m.machine_id,
         (SELECT gap FROM gc WHERE gc.machine_id = m.machine_id ORDER BY k DESC, gap LIMIT 1) AS modal_gap,
         (SELECT sum(k) FROM gc WHERE gc.machine_id = m.machine_id)
           - (SELECT k FROM gc WHERE gc.machine_id = m.machine_id ORDER BY k DESC, gap LIMIT 1) AS other_gaps,
         (SELECT min(gap) FROM gc WHERE gc.machine_id = m.machine_id) AS min_gap,
         (SELECT max(gap) FROM gc WHERE gc.machine_id = m.machine_id) AS max_gap
  FROM (SELECT DISTINCT machine_id FROM r) m
)
SELECT machine_id, 'missing' AS "check", col AS "column", CAST(count(*) FILTER (WHERE v IS NULL) AS DOUBLE) AS value
FROM cells GROUP BY machine_id, col
UNION ALL
SELECT machine_id, 'low_variance', col, CASE WHEN stddev_samp(v) < 0.01 THEN 1.0 ELSE 0.0 END
FROM cells WHERE col <> 'machine_status' GROUP BY machine_id, col
UNION ALL
SELECT machine_id, 'status_share', 'machine_status', count(*) FILTER (WHERE machine_status = 1) / count(machine_status)
FROM r GROUP BY machine_id
UNION ALL
SELECT machine_id, 'duplicate_timestamps', '*', CAST(count(*) - count(DISTINCT timestamp) AS DOUBLE) FROM r GROUP BY machine_id
UNION ALL SELECT machine_id, 'modal_gap', 'timestamp', modal_gap FROM cad
UNION ALL SELECT machine_id, 'other_gaps', 'timestamp', other_gaps FROM cad
UNION ALL SELECT machine_id, 'min_gap', 'timestamp', min_gap FROM cad
UNION ALL SELECT machine_id, 'max_gap', 'timestamp', max_gap FROM cad
