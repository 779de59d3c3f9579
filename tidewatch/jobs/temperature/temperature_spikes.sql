SELECT seq, sensor_id, ts, temperature, median(temperature) OVER recent AS baseline
FROM readings
WINDOW recent AS (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 9 AND abs(temperature - baseline) > 10
