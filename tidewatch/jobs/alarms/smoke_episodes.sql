WITH marked AS (
    SELECT *, smoke_level IS DISTINCT FROM lag(smoke_level) OVER (ORDER BY ts, seq) AS starts FROM smoke
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (ORDER BY ts, seq) AS episode FROM marked
)
SELECT
    min(seq) FILTER (starts) AS first_seq,
    smoke_level,
    min(ts) AS start_ts,
    lead(min(ts)) OVER (ORDER BY episode) AS end_ts,
    count(*) AS cnt,
    max(measure) AS peak_measure
FROM numbered
GROUP BY episode, smoke_level
