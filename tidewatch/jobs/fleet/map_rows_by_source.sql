SELECT
    seq,
    sensor_id,
    ts,
    celsius,
    CASE WHEN regexp_full_match(sensor_id, 'sensor_[0-9]{1,9}') THEN sensor_id[8:]::INT // 10 END AS source_no
FROM readings
WHERE temperature >= 25
