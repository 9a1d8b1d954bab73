-- Every vehicle's last ping at every full hour.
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
), p AS (
    SELECT trim(vehicleCode) AS vehicle, ct_ms, "timestamp" AS ts, "partition" AS part, "offset" AS off, trim(adcode) AS adcode,
           coalesce(status = '9', false) AS parked
    FROM pings WHERE ct_ms IS NOT NULL AND trim(vehicleCode) <> ''
), hours AS (
    SELECT unnest(range((epoch_us(min(ts)) + 3599999999) // 3600000000, epoch_us(max(ts)) // 3600000000 + 1)) AS h FROM p
), state AS (
    SELECT h, vehicle, arg_max({'a': adcode, 'p': parked}, (ct_ms, ts, part, off)) AS s
    FROM hours JOIN (SELECT vehicle, (ct_ms + 3599999) // 3600000 AS seen, unnest(arg_max({'ct_ms': ct_ms, 'ts': ts, 'part': part,
                            'off': off, 'adcode': adcode, 'parked': parked}, (ct_ms, ts, part, off))) FROM p GROUP BY 1, 2)
         ON seen <= h
    GROUP BY 1, 2
)
SELECT to_timestamp(h * 3600) AS hour, s.a AS adcode, count(*) FILTER (s.p) AS parked, count(*) FILTER (NOT s.p) AS riding
FROM state GROUP BY 1, 2
