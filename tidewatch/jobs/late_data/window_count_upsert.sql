SELECT sensor_id, end_10s AS window_end, count(*) AS cnt, count(*) FILTER (fate = 'late') AS late_cnt
FROM judged
WHERE fate <> 'dropped'
GROUP BY ALL
