SELECT seq, account_id, ts, amount, lag(seq) OVER in_order AS small_seq
FROM payments
WINDOW in_order AS (PARTITION BY account_id ORDER BY seq)
QUALIFY amount > 500
    AND lag(amount) OVER in_order < 1
    AND ts >= lag(ts) OVER in_order
    AND ts < lag(ts) OVER in_order + INTERVAL 60 SECOND
