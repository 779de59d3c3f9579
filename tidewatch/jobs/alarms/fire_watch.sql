SELECT r.seq, 'Risk of fire!' AS message, r.ts
FROM readings r
ASOF JOIN smoke_by_arrival s ON r.arrived_at >= s.arrived_at
WHERE r.temperature > 100 AND s.smoke_level = 'HIGH'
