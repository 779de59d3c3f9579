SELECT sensor_id, end_1s AS window_end, count(*) AS cnt, avg(celsius) AS avg_celsius
FROM stamped
GROUP BY ALL
