-- Every trip order once, with the day of its begin time (null when unparsable).
SELECT orderCode, userCode, vehicleCode,
       strftime(CASE WHEN regexp_full_match(begin_time, '[0-9]{14}') THEN try_strptime(begin_time, '%Y%m%d%H%M%S') END, '%Y%m%d') AS day
FROM trip_orders
