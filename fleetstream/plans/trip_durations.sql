-- Per trip: signed whole minutes and seconds, direction, over-limit flag, speed.
WITH o AS (
    SELECT orderCode, distance_km, epoch_us(CASE WHEN regexp_full_match(end_time, '[0-9]{14}') THEN try_strptime(end_time, '%Y%m%d%H%M%S') END) - epoch_us(CASE WHEN regexp_full_match(begin_time, '[0-9]{14}') THEN try_strptime(begin_time, '%Y%m%d%H%M%S') END) AS us FROM trip_orders
), d AS (
    SELECT orderCode, distance_km, trunc(us / 60000000)::BIGINT AS minutes, trunc(us / 1000000)::BIGINT AS seconds
    FROM o
)
SELECT orderCode, minutes, seconds, sign(seconds)::INTEGER AS direction, seconds > 7200 AS over_limit,
       CASE WHEN seconds > 0 THEN distance_km / (seconds / 3600.0) END AS speed_kmh
FROM d
