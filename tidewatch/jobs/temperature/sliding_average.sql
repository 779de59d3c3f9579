WITH placed AS (
    SELECT *, time_bucket(INTERVAL 2 SECOND, ts) + to_seconds(unnest([2, 4, 6, 8, 10])) AS window_end FROM stamped
)
SELECT sensor_id, window_end, count(*) AS cnt, avg(celsius) AS avg_celsius
FROM placed
WHERE watermark IS NULL OR watermark < window_end - INTERVAL 1 MILLISECOND
GROUP BY ALL
