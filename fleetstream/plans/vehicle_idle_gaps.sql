-- Idle seconds of each vehicle between one trip's end and the next trip's begin.
WITH o AS (
    SELECT vehicleCode, orderCode, CASE WHEN regexp_full_match(begin_time, '[0-9]{14}') THEN try_strptime(begin_time, '%Y%m%d%H%M%S') END AS b, CASE WHEN regexp_full_match(end_time, '[0-9]{14}') THEN try_strptime(end_time, '%Y%m%d%H%M%S') END AS e FROM trip_orders
), s AS (
    SELECT vehicleCode, orderCode, b,
           lag(orderCode) OVER (PARTITION BY vehicleCode ORDER BY b, orderCode) AS prev_orderCode,
           lag(e) OVER (PARTITION BY vehicleCode ORDER BY b, orderCode) AS prev_e
    FROM o WHERE b IS NOT NULL AND e IS NOT NULL AND e >= b
)
SELECT vehicleCode, orderCode, prev_orderCode, (epoch(b) - epoch(prev_e))::BIGINT AS idle_seconds
FROM s WHERE prev_orderCode IS NOT NULL
