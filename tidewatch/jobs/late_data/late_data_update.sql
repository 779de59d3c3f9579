WITH firings AS (
    SELECT sensor_id, end_10s, count(*) AS cnt, end_10s - INTERVAL 1 MILLISECOND AS fired_at, NULL AS seq
    FROM judged
    WHERE fate = 'on time'
    GROUP BY sensor_id, end_10s
    UNION ALL
    SELECT sensor_id, end_10s, count(*) OVER (PARTITION BY sensor_id, end_10s ORDER BY seq), watermark, seq
    FROM judged
    WHERE fate <> 'dropped'
    QUALIFY fate = 'late'
)
SELECT
    sensor_id,
    end_10s AS window_end,
    cnt,
    CASE WHEN row_number() OVER in_order = 1 THEN 'first' ELSE 'update' END AS label
FROM firings
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY fired_at, seq NULLS FIRST)
