SELECT
    sensor_id,
    count(*) AS cnt,
    count(*) FILTER (fate = 'on time') AS on_time_cnt,
    count(*) FILTER (fate = 'late') AS updating_cnt,
    count(*) FILTER (fate = 'dropped') AS dropped_cnt,
    count(*) FILTER (ts < watermark) AS behind_cnt,
    coalesce(max(epoch_us(watermark) - epoch_us(ts)) FILTER (ts < watermark) // 1000, 0) AS max_behind_ms
FROM judged
GROUP BY sensor_id
