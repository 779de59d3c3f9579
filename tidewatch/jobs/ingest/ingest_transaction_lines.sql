WITH fields AS (
    SELECT seq, [trim(field, ' ') FOR field IN string_split(line, ',')] AS field FROM transaction_lines
),
checked AS (
    SELECT
        *,
        CASE
            WHEN len(field) IS DISTINCT FROM 3 THEN 'malformed'
            WHEN NOT regexp_full_match(field[1], '[0-9]{1,18}') THEN 'bad_account'
            WHEN NOT regexp_full_match(field[2], '[0-9]{1,13}') THEN 'bad_timestamp'
            WHEN NOT regexp_full_match(field[3], '-?[0-9]{1,9}(\.[0-9]{1,2})?') THEN 'bad_amount'
            ELSE 'ok'
        END AS status
    FROM fields
)
SELECT
    seq,
    status,
    CASE WHEN status = 'ok' THEN field[1]::BIGINT END AS account_id,
    CASE WHEN status = 'ok' THEN make_timestamp(field[2]::BIGINT * 1000) END AS ts,
    CASE WHEN status = 'ok' THEN (field[3]::DECIMAL(15, 2) * 100)::BIGINT END AS amount_cents
FROM checked
