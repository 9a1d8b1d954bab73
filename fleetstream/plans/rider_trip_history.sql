-- Per rider: trips, first and last begin, total distance, md5 of the ID card.
SELECT r.userCode, coalesce(t.trips, 0)::BIGINT AS trips, t.first_begin, t.last_begin, t.km,
       md5(r.userCards) AS card_md5
FROM riders r LEFT JOIN (
    SELECT trim(userCode) AS u, count(*) AS trips, min(begin_time) AS first_begin, max(begin_time) AS last_begin,
           sum(distance_km) AS km
    FROM trip_orders GROUP BY 1) t ON trim(r.userCode) = t.u
