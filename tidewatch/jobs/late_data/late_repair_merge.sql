SELECT
    sensor_id,
    end_1s AS window_end,
    CASE WHEN bool_and(is_late) THEN 'insert' ELSE 'update' END AS merge_action,
    count(*) FILTER (NOT is_late) AS on_time_cnt,
    count(*) FILTER (is_late) AS late_cnt,
    avg(celsius) FILTER (NOT is_late) AS old_celsius,
    avg(celsius) AS new_celsius
FROM (SELECT *, (watermark >= end_1s - INTERVAL 1 MILLISECOND) IS TRUE AS is_late FROM stamped)
GROUP BY sensor_id, end_1s
HAVING bool_or(is_late)
