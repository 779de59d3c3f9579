WITH used AS (
    SELECT sensor_id, ts, arg_max(temperature, seq) AS temperature FROM readings GROUP BY ALL
),
bridged AS (
    SELECT *, lead(ts) OVER in_order AS next_ts, lead(temperature) OVER in_order AS next_temperature
    FROM used
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY ts)
    QUALIFY next_ts < ts + INTERVAL 10 SECOND
)
SELECT sensor_id, ts AS grid_ts, temperature, false AS interpolated
FROM used
WHERE epoch_us(ts) % 1000000 = 0
UNION ALL
SELECT
    sensor_id,
    grid_ts,
    temperature + (next_temperature - temperature) * epoch_us(grid_ts - ts) / epoch_us(next_ts - ts),
    true
FROM (SELECT *, unnest(range(time_bucket(INTERVAL 1 SECOND, ts), next_ts, INTERVAL 1 SECOND)) AS grid_ts FROM bridged)
WHERE grid_ts > ts
