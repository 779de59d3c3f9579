SELECT sensor_id, end_1s AS window_end, avg(celsius) AS avg_celsius
FROM stamped
WHERE watermark IS NULL OR watermark < end_1s - INTERVAL 1 MILLISECOND
GROUP BY ALL
