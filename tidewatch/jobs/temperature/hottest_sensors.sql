WITH peaks AS (
    SELECT *
    FROM stamped
    QUALIFY row_number() OVER (PARTITION BY end_10s, sensor_id ORDER BY temperature DESC, seq DESC) = 1
)
SELECT
    end_10s AS window_end,
    row_number() OVER (PARTITION BY end_10s ORDER BY temperature DESC, seq DESC)::INT AS place,
    sensor_id,
    ts,
    temperature
FROM peaks
QUALIFY place <= 3
