SELECT max(seq) AS seq, 'main' AS channel, sensor_id, end_10s AS window_end, count(*) AS cnt, NULL AS message
FROM judged
WHERE fate = 'on time'
GROUP BY sensor_id, end_10s
UNION ALL
SELECT seq, 'side-output', sensor_id, end_10s, NULL, '*** late reading ***' || sensor_id
FROM judged
WHERE fate <> 'on time'
