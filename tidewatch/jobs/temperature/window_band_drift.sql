WITH windows AS (
    SELECT
        sensor_id,
        end_10s AS window_end,
        count(*) AS cnt,
        list(temperature ORDER BY temperature) AS temperatures,
        temperatures[(cnt + 9) // 10] AS low_f,
        temperatures[-((cnt + 9) // 10)] AS high_f
    FROM judged
    WHERE fate = 'on time'
    GROUP BY sensor_id, end_10s
),
compared AS (
    SELECT
        *,
        lag(window_end) OVER in_order AS previous_end,
        lag(low_f) OVER in_order AS previous_low,
        lag(high_f) OVER in_order AS previous_high
    FROM windows
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY window_end)
)
SELECT
    sensor_id,
    window_end,
    cnt,
    low_f,
    high_f,
    previous_end,
    sum((temperature < previous_low)::INT)::BIGINT AS below_cnt,
    sum((temperature > previous_high)::INT)::BIGINT AS above_cnt
FROM (SELECT * EXCLUDE (temperatures), unnest(temperatures) AS temperature FROM compared)
GROUP BY ALL
