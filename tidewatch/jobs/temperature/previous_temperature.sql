SELECT seq, sensor_id, temperature, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous_temperature
FROM readings
