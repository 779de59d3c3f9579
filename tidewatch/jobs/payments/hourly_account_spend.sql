SELECT
    account_id,
    time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
    count(*) AS txn_count,
    sum(cents)::BIGINT AS total_cents,
    max(cents) AS max_cents
FROM payments
GROUP BY ALL
