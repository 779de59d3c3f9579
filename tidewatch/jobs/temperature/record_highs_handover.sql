SELECT seq, sensor_id, ts, temperature, max(temperature) OVER earlier AS previous_record
FROM readings
WINDOW earlier AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY previous_record IS NULL OR temperature > previous_record
