-- Latest known position of every vehicle.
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
SELECT vc AS vehicleCode, arg_max(ct_ms, (ct_ms, "timestamp", "offset", "partition")) AS ctTime,
       arg_max(lng, (ct_ms, "timestamp", "offset", "partition")) AS longitude,
       arg_max(lat, (ct_ms, "timestamp", "offset", "partition")) AS latitude,
       arg_max(orderCode, (ct_ms, "timestamp", "offset", "partition")) AS orderCode
FROM (SELECT *, trim(vehicleCode) AS vc,
             CASE WHEN isfinite(try_cast(trim(longitude) AS DOUBLE)) THEN try_cast(trim(longitude) AS DOUBLE) END AS lng,
             CASE WHEN isfinite(try_cast(trim(latitude) AS DOUBLE)) THEN try_cast(trim(latitude) AS DOUBLE) END AS lat
      FROM pings)
WHERE vc IS NOT NULL AND ct_ms IS NOT NULL AND lng IS NOT NULL AND lat IS NOT NULL GROUP BY vc
