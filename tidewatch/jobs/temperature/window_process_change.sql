WITH peaks AS (
    SELECT sensor_id, end_10s AS window_end, max(temperature) AS peak_f FROM judged WHERE fate = 'on time' GROUP BY ALL
)
SELECT *, lag(window_end) OVER in_order AS previous_end, peak_f - lag(peak_f) OVER in_order AS peak_change
FROM peaks
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY window_end)
