WITH marked AS (
    SELECT *, coalesce(temperature < lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts, seq), true) AS starts
    FROM readings
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS run FROM marked
)
SELECT
    min(seq) FILTER (starts) AS first_seq,
    sensor_id,
    min(ts) AS start_ts,
    max(ts) AS end_ts,
    min(temperature) AS start_temperature,
    max(temperature) AS end_temperature,
    count(*) AS cnt,
    CASE WHEN start_temperature = end_temperature THEN 'flat' ELSE 'rising' END AS kind
FROM numbered
GROUP BY sensor_id, run
HAVING end_ts >= start_ts + INTERVAL 500 MILLISECOND
