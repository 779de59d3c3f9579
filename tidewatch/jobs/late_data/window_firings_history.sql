WITH firings AS (
    SELECT sensor_id, end_10s AS window_end, count(*) AS cnt, NULL AS late_seq
    FROM judged
    WHERE fate = 'on time'
    GROUP BY sensor_id, end_10s
    UNION ALL
    SELECT sensor_id, end_10s, count(*) OVER (PARTITION BY sensor_id, end_10s ORDER BY seq), seq
    FROM judged
    WHERE fate <> 'dropped'
    QUALIFY fate = 'late'
)
SELECT *, CASE WHEN cnt = min(cnt) OVER (PARTITION BY sensor_id, window_end) THEN 'first' ELSE 'update' END AS label
FROM firings
