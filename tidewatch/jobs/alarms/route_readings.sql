SELECT 'late' AS route, seq, sensor_id, ts, temperature FROM stamped WHERE ts < watermark
UNION ALL
SELECT 'freezing', seq, sensor_id, ts, temperature FROM stamped WHERE temperature < 32
UNION ALL
SELECT 'hot', seq, sensor_id, ts, temperature FROM stamped WHERE temperature > 100
UNION ALL
SELECT 'main', seq, sensor_id, ts, temperature
FROM stamped
WHERE (ts < watermark) IS NOT TRUE AND temperature BETWEEN 32 AND 100
