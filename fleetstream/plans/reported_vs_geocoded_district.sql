-- Brute force: per reported district, pings whose nearest gazetteer place agrees, differs or is missing.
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
), places AS (
    SELECT DISTINCT CASE WHEN isfinite(try_cast(trim(longitude) AS DOUBLE)) THEN try_cast(trim(longitude) AS DOUBLE) END AS plng, CASE WHEN isfinite(try_cast(trim(latitude) AS DOUBLE)) THEN try_cast(trim(latitude) AS DOUBLE) END AS plat, trim(adcode) AS adcode,
           trim(address) AS address
    FROM gazetteer
), p AS (SELECT * FROM places WHERE plng IS NOT NULL AND plat IS NOT NULL AND adcode <> '[]'
), t AS (
    SELECT trim(adcode) AS reported, "offset", "partition", topic, CASE WHEN isfinite(try_cast(trim(longitude) AS DOUBLE)) THEN try_cast(trim(longitude) AS DOUBLE) END AS lng, CASE WHEN isfinite(try_cast(trim(latitude) AS DOUBLE)) THEN try_cast(trim(latitude) AS DOUBLE) END AS lat
    FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM pings)
), t2 AS (SELECT * FROM t WHERE lng IS NOT NULL AND lat IS NOT NULL
), c AS (
    SELECT t2.topic, t2."partition", t2."offset", p.*,
           2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(p.plat - t2.lat) / 2), 2)
               + cos(radians(t2.lat)) * cos(radians(p.plat)) * pow(sin(radians(p.plng - t2.lng) / 2), 2)))) AS d
    FROM t2 JOIN p ON abs(p.plat - t2.lat) < 0.01
), best AS (
    SELECT topic, "partition", "offset", arg_min(adcode, (d, adcode, address, plng, plat)) AS geocoded
    FROM c WHERE d <= 500 GROUP BY ALL
)
SELECT reported, count(*) AS pings, count(*) FILTER (WHERE geocoded = reported) AS matched,
       count(*) FILTER (WHERE geocoded IS NOT NULL AND geocoded IS DISTINCT FROM reported) AS differing,
       count(*) FILTER (WHERE geocoded IS NULL) AS unplaced
FROM t2 LEFT JOIN best USING (topic, "partition", "offset") GROUP BY reported
