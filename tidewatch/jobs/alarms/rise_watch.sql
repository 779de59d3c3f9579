WITH RECURSIVE compared AS (
    SELECT seq, sensor_id, arrived_at AS clock, coalesce(temperature < lag(temperature) OVER in_order, true) AS starts
    FROM readings
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY arrived_at, seq)
),
numbered AS MATERIALIZED (
    SELECT *, sum(starts::INT) OVER (PARTITION BY sensor_id ORDER BY clock, seq) AS run FROM compared
),
rises AS (
    SELECT *, clock + INTERVAL 500 MILLISECOND AS deadline
    FROM numbered
    WHERE NOT starts
    QUALIFY seq = min(seq) OVER (PARTITION BY sensor_id, run, clock)
),
linked AS MATERIALIZED (
    SELECT r.*, n.seq AS next_seq
    FROM rises r
    ASOF LEFT JOIN rises n ON r.sensor_id = n.sensor_id AND r.run = n.run AND r.deadline <= n.clock
),
timers AS (
    SELECT * FROM linked QUALIFY clock = min(clock) OVER (PARTITION BY sensor_id, run)
    UNION ALL
    SELECT n.* FROM timers t JOIN linked n ON n.seq = t.next_seq
)
SELECT
    sensor_id,
    deadline AS fired_at,
    'Temperature of sensor ''' || sensor_id || ''' monotonically increased for 0.5 second.' AS message
FROM timers
LEFT JOIN (SELECT sensor_id, run - 1 AS run, clock AS fell_at FROM numbered WHERE starts) USING (sensor_id, run)
WHERE fell_at IS NULL OR deadline <= fell_at
