-- Bad ping records per day and problem kind; each record judged once, extra copies are redelivered.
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
), rec AS (
    SELECT p.*, c.copies, try(decode(c.value)) AS s,
           CASE WHEN isfinite(try_cast(trim(longitude) AS DOUBLE)) THEN try_cast(trim(longitude) AS DOUBLE) END AS lng,
           CASE WHEN isfinite(try_cast(trim(latitude) AS DOUBLE)) THEN try_cast(trim(latitude) AS DOUBLE) END AS lat
    FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM pings) p
    JOIN (SELECT topic, "partition", "offset", count(*) AS copies, any_value(value) AS value
          FROM ping_messages WHERE topic = 'fleet-locus' GROUP BY ALL) c USING (topic, "partition", "offset")
)
SELECT day, problem, sum(n)::BIGINT AS records FROM (
    SELECT bdp_day AS day, 'redelivered' AS problem, copies - 1 AS n FROM rec
    UNION ALL SELECT bdp_day, 'bad_payload', CASE WHEN s IS NULL OR NOT coalesce(json_valid(s), false)
        OR json_type(s) <> 'OBJECT' THEN 1 ELSE 0 END FROM rec
    UNION ALL SELECT bdp_day, 'bad_clock', CASE WHEN coalesce(regexp_full_match(ctTime, '0*[1-9][0-9]*'), false) THEN 0 ELSE 1 END FROM rec
    UNION ALL SELECT bdp_day, 'no_rider', CASE WHEN coalesce(trim(userCode), '') = '' THEN 1 ELSE 0 END FROM rec
    UNION ALL SELECT bdp_day, 'outside_country', CASE WHEN coalesce(lng BETWEEN 73.66 AND 135.05
        AND lat BETWEEN 3.86 AND 53.55, false) THEN 0 ELSE 1 END FROM rec
) WHERE n > 0 GROUP BY day, problem
