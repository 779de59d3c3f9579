SELECT
    sensor_id,
    count(*) AS cnt,
    count(*) FILTER (ts < arrived_at - INTERVAL 1 DAY) AS reset_cnt,
    floor(max(epoch_us(ts) - epoch_us(arrived_at)) / 1000)::BIGINT AS offset_ms,
    CASE
        WHEN reset_cnt > 0 THEN 'reset'
        WHEN offset_ms > 1000 THEN 'ahead'
        WHEN offset_ms < -1000 THEN 'behind'
        ELSE 'in step'
    END AS clock
FROM readings
GROUP BY sensor_id
