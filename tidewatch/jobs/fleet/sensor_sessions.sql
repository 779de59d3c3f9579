WITH marked AS (
    SELECT *, (ts >= lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) + INTERVAL 10 SECOND) IS TRUE AS resumes
    FROM readings
),
numbered AS (
    SELECT *, sum(resumes::INT) OVER (PARTITION BY sensor_id ORDER BY ts) AS session FROM marked
)
SELECT sensor_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS cnt, avg(celsius) AS avg_celsius
FROM numbered
GROUP BY sensor_id, session
