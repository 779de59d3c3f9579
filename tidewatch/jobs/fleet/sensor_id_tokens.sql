WITH split AS (
    SELECT seq, string_split(rtrim(sensor_id, '_'), '_') AS tokens
    FROM readings
    WHERE temperature >= 25 AND NOT regexp_full_match(sensor_id, '_+')
)
SELECT seq, (generate_subscripts(tokens, 1) - 1)::INT AS token_index, unnest(tokens) AS token FROM split
