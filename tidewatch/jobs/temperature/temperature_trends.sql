WITH timed AS (
    SELECT
        *,
        time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS window_end,
        microsecond(ts) / 1e6 AS elapsed
    FROM readings
)
SELECT
    sensor_id,
    window_end,
    count(*) AS cnt,
    regr_slope(temperature, elapsed) AS slope_per_second,
    regr_intercept(temperature, elapsed) + slope_per_second * (max(elapsed) + 10) AS forecast_f
FROM timed
GROUP BY sensor_id, window_end
HAVING count(DISTINCT ts) > 1
