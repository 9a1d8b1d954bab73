-- Per vehicle and begin day: trips, ride minutes, distance and vehicle labels.
WITH o AS (
    SELECT vehicleCode, CASE WHEN regexp_full_match(begin_time, '[0-9]{14}') THEN try_strptime(begin_time, '%Y%m%d%H%M%S') END AS b, CASE WHEN regexp_full_match(end_time, '[0-9]{14}') THEN try_strptime(end_time, '%Y%m%d%H%M%S') END AS e, distance_km FROM trip_orders
), m AS (
    SELECT vehicleCode, strftime(b, '%Y%m%d') AS day,
           trunc((epoch_us(e) - epoch_us(b)) / 60000000)::BIGINT AS mins, distance_km
    FROM o WHERE b IS NOT NULL
)
SELECT m.vehicleCode, day, count(*) AS trips, sum(CASE WHEN mins >= 0 THEN mins END)::BIGINT AS minutes,
       sum(distance_km) AS km,
       any_value(CASE v.vehicleType WHEN '1' THEN 'bike' WHEN '2' THEN 'car' END) AS type_label,
       any_value(CASE v.vehicleStatus WHEN '0' THEN 'unused' WHEN '1' THEN 'running' WHEN '2' THEN 'in repair'
                 WHEN '9' THEN 'scrapped' END) AS status_label
FROM m LEFT JOIN vehicles v ON v.vehicleCode = m.vehicleCode
GROUP BY m.vehicleCode, day
