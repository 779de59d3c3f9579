SELECT
    window_seconds,
    sensor_id,
    time_bucket(to_seconds(window_seconds), ts) + to_seconds(window_seconds) AS window_end,
    count(*) AS cnt,
    min(celsius) AS min_celsius,
    max(celsius) AS max_celsius,
    avg(celsius) AS avg_celsius
FROM (SELECT *, unnest([10, 60, 3600]) AS window_seconds FROM readings)
GROUP BY ALL
