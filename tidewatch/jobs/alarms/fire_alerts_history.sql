SELECT 'Risk of fire!' AS message, r.ts
FROM readings r
ASOF JOIN smoke_by_time s ON r.ts >= s.ts
WHERE r.temperature > 100 AND s.smoke_level = 'HIGH'
