SELECT 'main' AS channel, seq, sensor_id, ts, temperature, NULL AS message
FROM readings
UNION ALL
SELECT 'freezing-alarms', seq, sensor_id, ts, temperature, 'Freezing Alarm for' || sensor_id
FROM readings
WHERE temperature < 32
