-- Trips started per district and UTC hour with distinct riders and vehicles.
SELECT adcode, strftime(b, '%Y%m%d%H') AS hour, count(*) AS trips, count(DISTINCT userCode) AS riders,
       count(DISTINCT vehicleCode) AS vehicles
FROM (SELECT *, CASE WHEN regexp_full_match(begin_time, '[0-9]{14}') THEN try_strptime(begin_time, '%Y%m%d%H%M%S') END AS b FROM trip_orders) WHERE b IS NOT NULL GROUP BY ALL
