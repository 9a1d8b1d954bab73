-- Each trip as a begin row, one row per whole minute, and an end row.
WITH o AS (
    SELECT orderCode, userCode, vehicleCode, CASE WHEN regexp_full_match(begin_time, '[0-9]{14}') THEN try_strptime(begin_time, '%Y%m%d%H%M%S') END AS b, CASE WHEN regexp_full_match(end_time, '[0-9]{14}') THEN try_strptime(end_time, '%Y%m%d%H%M%S') END AS e FROM trip_orders
), t AS (
    SELECT *, greatest(trunc((epoch_us(e) - epoch_us(b)) / 60000000)::BIGINT, 1) AS last
    FROM o WHERE b IS NOT NULL AND e IS NOT NULL AND e >= b
)
SELECT orderCode, userCode, vehicleCode, seq::INTEGER AS seq,
       CASE WHEN seq = 0 THEN b WHEN seq = last THEN e ELSE b + to_minutes(seq) END AS at,
       CASE WHEN seq = 0 THEN '0' WHEN seq = last THEN '9' ELSE '1' END AS status
FROM t, range(0, last + 1) r(seq)
