WITH batched AS (
    SELECT ts, end_10s, time_bucket(INTERVAL 1 SECOND, arrived_at) + INTERVAL 1 SECOND AS batch_end FROM stamped
),
marks AS (
    SELECT batch_end, max(max(ts)) OVER earlier - INTERVAL 5 SECOND AS watermark
    FROM batched
    GROUP BY batch_end
    WINDOW earlier AS (ORDER BY batch_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    batch_end,
    watermark,
    count(*) AS cnt,
    count(*) FILTER (ts < watermark) AS behind_cnt,
    count(*) FILTER (end_10s - INTERVAL 1 MILLISECOND <= watermark) AS closed_cnt
FROM batched
JOIN marks USING (batch_end)
GROUP BY ALL
