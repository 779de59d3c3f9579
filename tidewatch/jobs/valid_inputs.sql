WITH readings AS (
    SELECT
        seq,
        sensor_id,
        make_timestamp(epoch_us(ts)) AS ts,
        temperature,
        (temperature - 32) * (5.0::DOUBLE / 9) AS celsius,
        make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(temperature)
),
-- Readings with the ends of their windows and the watermark that they met.
stamped AS (
    SELECT
        *,
        time_bucket(INTERVAL 1 SECOND, ts) + INTERVAL 1 SECOND AS end_1s,
        time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS end_10s,
        max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
    FROM readings
),
-- What becomes of each reading in its ten-second window, with five seconds of allowed lateness.
judged AS (
    SELECT
        *,
        CASE
            WHEN watermark >= end_10s + INTERVAL 4999 MILLISECOND THEN 'dropped'
            WHEN watermark >= end_10s - INTERVAL 1 MILLISECOND THEN 'late'
            ELSE 'on time'
        END AS fate
    FROM stamped
),
smoke AS (
    SELECT
        seq,
        make_timestamp(epoch_us(ts)) AS ts,
        measure,
        CASE WHEN measure > 0.8 THEN 'HIGH' ELSE 'LOW' END AS smoke_level,
        make_timestamp(epoch_us(arrived_at)) AS arrived_at
    FROM smoke_samples
    WHERE ts IS NOT NULL AND isfinite(measure)
),
smoke_by_time AS (
    SELECT * FROM smoke QUALIFY seq = max(seq) OVER (PARTITION BY ts)
),
smoke_by_arrival AS (
    SELECT * FROM smoke QUALIFY seq = max(seq) OVER (PARTITION BY arrived_at)
),
payments AS (
    SELECT DISTINCT seq, account_id, make_timestamp(epoch_us(ts)) AS ts, amount, round(amount * 100)::BIGINT AS cents
    FROM account_transactions
    WHERE account_id IS NOT NULL AND ts IS NOT NULL AND isfinite(amount) AND abs(amount) < 1e9
),
triples AS (
    SELECT seq, triple[1] AS group_key, triple[2] AS value, triple[3] AS extra
    FROM counter_triples
    WHERE len(triple) = 3 AND list_count(triple) = 3
)
