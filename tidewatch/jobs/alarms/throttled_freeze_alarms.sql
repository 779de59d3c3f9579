WITH RECURSIVE freezing AS (
    SELECT seq, sensor_id, arrived_at, row_number() OVER (PARTITION BY sensor_id ORDER BY arrived_at, seq) AS place
    FROM readings
    WHERE temperature < 32
    QUALIFY seq = min(seq) OVER (PARTITION BY sensor_id, arrived_at)
),
linked AS MATERIALIZED (
    SELECT f.*, n.seq AS next_seq
    FROM freezing f
    ASOF LEFT JOIN freezing n ON f.sensor_id = n.sensor_id AND f.arrived_at + INTERVAL 10 SECOND <= n.arrived_at
),
alarms AS (
    SELECT *, 0::BIGINT AS held_back FROM linked WHERE place = 1
    UNION ALL
    SELECT n.*, n.place - a.place - 1 FROM alarms a JOIN linked n ON n.seq = a.next_seq
)
SELECT seq, sensor_id, arrived_at, held_back FROM alarms
