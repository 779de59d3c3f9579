SELECT seq, sensor_id, ts, watermark, (ts < watermark) IS TRUE AS is_behind, fate <> 'on time' AS window_closed
FROM judged
