SELECT
    sensor_id,
    count(*) AS cnt,
    max(ts) AS last_ts,
    last(temperature ORDER BY ts, seq) AS last_temperature,
    last(ts ORDER BY temperature, seq) AS max_ts,
    max(temperature) AS max_temperature
FROM readings
GROUP BY sensor_id
