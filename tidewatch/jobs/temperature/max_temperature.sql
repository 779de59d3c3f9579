WITH running AS (
    SELECT *, max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS max_temperature FROM readings
)
SELECT
    seq,
    sensor_id,
    last_value(CASE WHEN temperature = max_temperature THEN ts END IGNORE NULLS) OVER so_far AS max_ts,
    max_temperature
FROM running
WINDOW so_far AS (PARTITION BY sensor_id ORDER BY seq)
