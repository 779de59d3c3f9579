SELECT r.seq, r.sensor_id, r.ts, CASE WHEN actual.smoke_level = 'HIGH' THEN 'missed' ELSE 'spurious' END AS verdict
FROM readings r
ASOF LEFT JOIN smoke_by_arrival live ON r.arrived_at >= live.arrived_at
ASOF LEFT JOIN smoke_by_time actual ON r.ts >= actual.ts
WHERE r.temperature > 100 AND coalesce(live.smoke_level, 'LOW') <> coalesce(actual.smoke_level, 'LOW')
