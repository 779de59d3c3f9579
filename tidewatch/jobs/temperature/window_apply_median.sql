WITH centred AS (
    SELECT *, median(temperature) OVER (PARTITION BY sensor_id, end_10s) AS median_f
    FROM stamped
)
SELECT sensor_id, end_10s AS window_end, count(*) AS cnt, median_f, median(abs(temperature - median_f)) AS mad_f
FROM centred
GROUP BY sensor_id, end_10s, median_f
