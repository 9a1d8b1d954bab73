-- Per trip: great-circle path length over consecutive pings, beside the order's distance.
WITH pings AS (
    SELECT topic, "partition", "offset", key,
           json_extract_string(j, '$.orderCode') AS orderCode,
           json_extract_string(j, '$.userCode') AS userCode,
           json_extract_string(j, '$.vehicleCode') AS vehicleCode,
           json_extract_string(j, '$.status') AS status,
           json_extract_string(j, '$.adcode') AS adcode,
           json_extract_string(j, '$.longitude') AS longitude,
           json_extract_string(j, '$.latitude') AS latitude,
           json_extract_string(j, '$.geoHash') AS geoHash,
           json_extract_string(j, '$.province') AS province,
           json_extract_string(j, '$.district') AS district,
           coalesce(json_extract_string(j, '$.address'), json_extract_string(j, '$.addr')) AS address,
           json_extract_string(j, '$.gSignal') AS gSignal,
           json_extract_string(j, '$.ctTime') AS ctTime,
           "timestamp",
           CASE WHEN regexp_full_match(json_extract_string(j, '$.ctTime'), '-?[0-9]{1,18}')
                 AND json_extract_string(j, '$.ctTime')::BIGINT > 0
                THEN json_extract_string(j, '$.ctTime')::BIGINT END AS ct_ms,
           strftime(make_timestamp(ct_ms * 1000), '%Y%m%d') AS bdp_day
    FROM (SELECT *, CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s::JSON END END AS j
          FROM (SELECT *, try(decode(value)) AS s FROM ping_messages WHERE topic = 'fleet-locus'))
)
SELECT s.orderCode, count(*) AS pings,
       sum(CASE WHEN plng IS NULL THEN 0.0 ELSE 2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(lat - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lng - plng) / 2), 2)))) END) AS path_m,
       any_value(o.distance_km) AS order_km
FROM (
    SELECT *, lag(lng) OVER w AS plng, lag(lat) OVER w AS plat
    FROM (
        SELECT orderCode, ct, arg_max(lng, ("timestamp", "partition", "offset")) AS lng,
               arg_max(lat, ("timestamp", "partition", "offset")) AS lat
        FROM (SELECT *, CASE WHEN regexp_full_match(ctTime, '-?[0-9]{1,18}') THEN ctTime::BIGINT END AS ct,
                     CASE WHEN isfinite(try_cast(trim(longitude) AS DOUBLE)) THEN try_cast(trim(longitude) AS DOUBLE) END AS lng, CASE WHEN isfinite(try_cast(trim(latitude) AS DOUBLE)) THEN try_cast(trim(latitude) AS DOUBLE) END AS lat FROM pings)
        WHERE orderCode IS NOT NULL AND ct IS NOT NULL AND lng IS NOT NULL AND lat IS NOT NULL
        GROUP BY orderCode, ct)
    WINDOW w AS (PARTITION BY orderCode ORDER BY ct)) s
LEFT JOIN trip_orders o ON o.orderCode = s.orderCode
GROUP BY s.orderCode
