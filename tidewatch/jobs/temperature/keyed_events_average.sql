SELECT
    user_id,
    event_type,
    time_bucket(INTERVAL 1 DAY, make_timestamp(epoch_us(ts))) + INTERVAL 1 DAY AS window_end,
    count(*) AS cnt,
    avg(value) AS avg_value
FROM events
WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
GROUP BY ALL
