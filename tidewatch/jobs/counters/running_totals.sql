SELECT
    seq,
    group_key,
    (sum(value) OVER so_far)::BIGINT AS total,
    first_value(extra) OVER so_far AS first_extra,
    format('[{}, {}, {}]', group_key, total, first_extra) AS line
FROM triples
WINDOW so_far AS (PARTITION BY group_key ORDER BY seq)
