-- Final state of the first-arrival stream: the earliest (received_at, reading_id) row per machine and timestamp.
SELECT reading_id, machine_id, timestamp, received_at, sensor_00, sensor_01, sensor_02, sensor_03, sensor_04, machine_status
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY machine_id, timestamp ORDER BY received_at, reading_id) = 1
