SELECT
    sensor_id,
    end_10s AS window_end,
    count(*) OVER so_far AS cnt,
    CASE WHEN fate = 'late' THEN seq END AS late_seq,
    avg(celsius) OVER so_far AS avg_celsius,
    max(celsius) OVER so_far AS max_celsius
FROM judged
WHERE fate <> 'dropped'
WINDOW so_far AS (PARTITION BY sensor_id, end_10s ORDER BY seq)
QUALIFY fate = 'late' OR lead(fate) OVER so_far IS DISTINCT FROM 'on time'
