SELECT 'freeze' AS kind, seq, sensor_id AS subject, ts FROM readings WHERE temperature < 32
UNION ALL
SELECT 'fire', r.seq, r.sensor_id, r.ts
FROM readings r
ASOF JOIN smoke_by_arrival s ON r.arrived_at >= s.arrived_at
WHERE r.temperature > 100 AND s.smoke_level = 'HIGH'
UNION ALL
SELECT 'account', seq, account_id::VARCHAR, ts FROM payments WHERE amount > 500
