WITH outages AS (
    SELECT
        seq AS last_seq,
        arrived_at AS silent_from,
        lead(arrived_at) OVER (ORDER BY arrived_at, seq) AS silent_until,
        smoke_level AS assumed_level
    FROM smoke
    QUALIFY coalesce(silent_until, (SELECT max(arrived_at) FROM readings)) >= silent_from + INTERVAL 1 SECOND
)
SELECT outages.*, count(hot.seq) AS hot_cnt
FROM outages
LEFT JOIN (FROM readings WHERE temperature > 100) hot
    ON arrived_at >= silent_from AND arrived_at < coalesce(silent_until, 'infinity')
GROUP BY ALL
