WITH flagged AS (
    SELECT
        seq,
        true AS every,
        amount > 500 AS large,
        large
            AND lag(amount) OVER in_order < 1
            AND epoch_us(ts) - epoch_us(lag(ts) OVER in_order) BETWEEN 0 AND 59999999 AS small_then_large,
        count(*) OVER recent >= 5 AS velocity
    FROM payments
    WINDOW
        in_order AS (PARTITION BY account_id ORDER BY seq),
        recent AS (PARTITION BY account_id ORDER BY epoch_us(ts) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
),
verdicts AS (
    SELECT txn_seq AS seq, bool_or(is_fraud) AS is_fraud
    FROM fraud_labels
    WHERE txn_seq IN (SELECT seq FROM payments)
    GROUP BY txn_seq
)
SELECT
    rule,
    count(*) FILTER (alerted) AS alert_cnt,
    count(is_fraud) FILTER (alerted) AS reviewed_cnt,
    avg(is_fraud::INT) FILTER (alerted) AS precision,
    count(*) FILTER (alerted AND is_fraud) / (SELECT nullif(count(*), 0) FROM verdicts WHERE is_fraud) AS recall
FROM (FROM flagged UNPIVOT INCLUDE NULLS (alerted FOR rule IN (every, large, small_then_large, velocity)))
LEFT JOIN verdicts USING (seq)
GROUP BY rule
