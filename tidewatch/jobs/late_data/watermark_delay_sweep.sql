WITH settings AS (
    SELECT delay_ms, unnest([0, 5000]) AS lateness_ms
    FROM unnest([0, 1000, 2000, 5000, 10000, 30000]) AS delays(delay_ms)
),
-- How far the newest time seen is past the close of each reading's window.
overruns AS (
    SELECT (epoch_us(watermark) - epoch_us(end_10s)) / 1000 + 5001 AS ms FROM stamped
)
SELECT
    delay_ms,
    lateness_ms,
    (SELECT count(*) FROM overruns WHERE ms IS NULL OR ms < delay_ms) AS on_time_cnt,
    (SELECT count(*) FROM overruns WHERE ms >= delay_ms AND ms < delay_ms + lateness_ms) AS updating_cnt,
    (SELECT count(*) FROM overruns WHERE ms >= delay_ms + lateness_ms) AS dropped_cnt
FROM settings
