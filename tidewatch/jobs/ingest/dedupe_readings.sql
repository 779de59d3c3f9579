SELECT seq, sensor_id, ts, temperature
FROM readings
WHERE seq IN (SELECT min(seq) FROM readings GROUP BY sensor_id, ts, temperature)
