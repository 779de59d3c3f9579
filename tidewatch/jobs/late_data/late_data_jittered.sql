WITH jittered AS (
    SELECT
        seq,
        sensor_id,
        ts + to_milliseconds((seq % 2147483647 + 2147483647) % 2147483647 * 2654435761 % 7000) AS ts
    FROM readings
),
rejudged AS (
    SELECT
        *,
        time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS end_10s,
        max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark,
        CASE
            WHEN watermark >= end_10s + INTERVAL 4999 MILLISECOND THEN 'dropped'
            WHEN watermark >= end_10s - INTERVAL 1 MILLISECOND THEN 'late'
            ELSE 'on time'
        END AS fate
    FROM jittered
),
firings AS (
    SELECT sensor_id, end_10s, count(*) AS cnt, end_10s - INTERVAL 1 MILLISECOND AS fired_at, NULL AS seq
    FROM rejudged
    WHERE fate = 'on time'
    GROUP BY sensor_id, end_10s
    UNION ALL
    SELECT sensor_id, end_10s, count(*) OVER (PARTITION BY sensor_id, end_10s ORDER BY seq), watermark, seq
    FROM rejudged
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
