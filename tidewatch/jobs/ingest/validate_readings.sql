SELECT
    seq,
    sensor_id,
    make_timestamp(epoch_us(ts)) AS ts,
    CASE
        WHEN sensor_id IS NULL THEN 'null_id'
        WHEN ts IS NULL THEN 'null_ts'
        WHEN temperature IS NULL THEN 'null_temperature'
        ELSE 'not_finite'
    END AS reason
FROM sensor_readings
ANTI JOIN readings USING (seq)
