SELECT sensor_id, arrived_at + INTERVAL 10 SECOND AS fired_at, seq AS last_seq
FROM readings
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY arrived_at, seq)
QUALIFY fired_at <= coalesce(lead(arrived_at) OVER in_order, max(arrived_at) OVER ())
