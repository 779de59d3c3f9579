WITH leaders AS (
    SELECT ts - INTERVAL 5 SECOND AS watermark, arg_min(sensor_id, seq) AS sensor_id FROM readings GROUP BY ts
)
SELECT
    leaders.sensor_id,
    count(*) AS paced_cnt,
    count(*) FILTER (stamped.sensor_id <> leaders.sensor_id AND ts < watermark) AS left_behind_cnt
FROM stamped
JOIN leaders USING (watermark)
GROUP BY leaders.sensor_id
