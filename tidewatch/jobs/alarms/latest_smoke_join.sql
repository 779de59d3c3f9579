SELECT r.seq, r.sensor_id, r.ts, r.temperature, coalesce(s.smoke_level, 'LOW') AS smoke_level, s.seq AS smoke_seq
FROM readings r
ASOF LEFT JOIN smoke_by_time s ON r.ts >= s.ts
