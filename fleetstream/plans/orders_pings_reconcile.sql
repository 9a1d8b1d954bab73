-- Trip orders matched with their pings, one row per order code on either side.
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
SELECT coalesce(o.orderCode, s.orderCode) AS orderCode, o.orderCode IS NOT NULL AS in_orders,
       coalesce(s.pings, 0)::BIGINT AS pings,
       coalesce(s.pings, 0) > 0 AND NOT coalesce(s.has_begin, false) AS missing_begin,
       coalesce(s.pings, 0) > 0 AND NOT coalesce(s.has_end, false) AS missing_end
FROM trip_orders o FULL OUTER JOIN (
    SELECT orderCode, count(DISTINCT (ctTime, status)) AS pings,
           bool_or(coalesce(status = '0', false)) AS has_begin, bool_or(coalesce(status = '9', false)) AS has_end
    FROM pings WHERE orderCode IS NOT NULL GROUP BY orderCode) s ON o.orderCode = s.orderCode
