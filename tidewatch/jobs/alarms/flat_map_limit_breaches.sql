SELECT seq, 'deep_cold' AS limit_name, sensor_id, 25 - temperature AS margin FROM readings WHERE temperature < 25
UNION ALL
SELECT seq, 'freezing', sensor_id, 32 - temperature FROM readings WHERE temperature < 32
UNION ALL
SELECT seq, 'hot', sensor_id, temperature - 100 FROM readings WHERE temperature > 100
