SELECT seq, account_id, ts, cents AS amount_cents FROM payments
