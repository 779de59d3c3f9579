WITH numbered AS (
    SELECT
        *,
        sum((temperature >= 32)::INT) OVER in_order AS episode,
        row_number() OVER in_order AS place,
        lead(ts) OVER in_order AS next_ts
    FROM readings
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY ts, seq)
)
SELECT
    arg_min(seq, place) AS first_seq,
    sensor_id,
    min(ts) AS start_ts,
    max(ts) AS end_ts,
    count(*) AS cnt,
    min(temperature) AS min_temperature,
    arg_max_null(next_ts, place) AS thawed_ts
FROM numbered
WHERE temperature < 32
GROUP BY sensor_id, episode
