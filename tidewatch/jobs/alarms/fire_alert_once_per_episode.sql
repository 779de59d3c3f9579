WITH changes AS (
    SELECT * FROM smoke QUALIFY smoke_level <> lag(smoke_level, 1, 'LOW') OVER (ORDER BY arrived_at, seq)
),
in_force AS (
    SELECT * FROM changes QUALIFY seq = max(seq) OVER (PARTITION BY arrived_at)
)
SELECT r.seq, r.sensor_id, r.ts, s.seq AS episode_seq
FROM readings r
ASOF JOIN in_force s ON r.arrived_at >= s.arrived_at
WHERE r.temperature > 100 AND s.smoke_level = 'HIGH'
QUALIFY row_number() OVER (PARTITION BY s.seq, r.sensor_id ORDER BY r.arrived_at, r.seq) = 1
