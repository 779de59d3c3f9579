WITH compared AS (
    SELECT
        *,
        epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (PARTITION BY sensor_id ORDER BY arrived_at)) AS gap,
        temperature <> min(temperature) OVER (PARTITION BY sensor_id, ts) AS conflicts
    FROM readings
)
SELECT
    raw.sensor_id,
    count(*) AS total_cnt,
    count(*) - count(valid.seq) AS invalid_cnt,
    count(valid.seq) - count(DISTINCT (valid.ts, valid.temperature)) FILTER (valid.seq IS NOT NULL) AS resent_cnt,
    count(DISTINCT valid.ts) FILTER (conflicts) AS conflict_cnt,
    max(valid.arrived_at) AS last_arrived_at,
    max(gap) // 1000 AS longest_silence_ms
FROM sensor_readings raw
LEFT JOIN compared valid ON valid.seq = raw.seq
WHERE raw.sensor_id IS NOT NULL
GROUP BY raw.sensor_id
