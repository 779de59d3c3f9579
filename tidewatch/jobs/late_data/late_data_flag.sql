SELECT 'main' AS channel, seq, sensor_id, ts, temperature FROM readings
UNION ALL
SELECT 'side-output', seq, sensor_id, ts, temperature FROM stamped WHERE ts < watermark
