SELECT seq, account_id, ts, count(*) OVER recent AS txn_count, (sum(cents) OVER recent)::BIGINT AS total_cents
FROM payments
WINDOW recent AS (PARTITION BY account_id ORDER BY epoch_us(ts) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
QUALIFY txn_count >= 5
