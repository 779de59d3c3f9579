WITH changes AS (
    SELECT * FROM smoke QUALIFY smoke_level IS DISTINCT FROM lag(smoke_level) OVER (ORDER BY ts, seq)
),
spells AS (
    SELECT seq AS first_seq, smoke_level, ts AS start_ts, lead(ts) OVER (ORDER BY ts, seq) AS end_ts
    FROM changes
    QUALIFY end_ts IS DISTINCT FROM start_ts
)
SELECT
    first_seq,
    start_ts,
    end_ts,
    count(*) AS alert_cnt,
    count(DISTINCT sensor_id) AS sensor_cnt,
    min(ts) AS first_alert_ts,
    max(temperature) AS peak_temperature
FROM readings
ASOF JOIN spells ON ts >= start_ts
WHERE temperature > 100 AND smoke_level = 'HIGH'
GROUP BY ALL
