SELECT seq, account_id, ts, count(*) OVER so_far AS txn_count, (sum(cents) OVER so_far)::BIGINT AS total_cents
FROM payments
WINDOW so_far AS (PARTITION BY account_id ORDER BY ts, seq)
