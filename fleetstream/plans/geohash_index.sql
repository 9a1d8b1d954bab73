-- Every ping with double coordinates and its length-8 geohash.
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
), pts AS (
    SELECT *, CASE WHEN lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 THEN substr('0123456789bcdefghjkmnpqrstuvwxyz', (((((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 19) & 1) << 39) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 19) & 1) << 38) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 18) & 1) << 37) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 18) & 1) << 36) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 17) & 1) << 35) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 17) & 1) << 34) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 16) & 1) << 33) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 16) & 1) << 32) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 15) & 1) << 31) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 15) & 1) << 30) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 14) & 1) << 29) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 14) & 1) << 28) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 13) & 1) << 27) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 13) & 1) << 26) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 12) & 1) << 25) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 12) & 1) << 24) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 11) & 1) << 23) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 11) & 1) << 22) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 10) & 1) << 21) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 10) & 1) << 20) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 9) & 1) << 19) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 9) & 1) << 18) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 8) & 1) << 17) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 8) & 1) << 16) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 7) & 1) << 15) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 7) & 1) << 14) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 6) & 1) << 13) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 6) & 1) << 12) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 5) & 1) << 11) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 5) & 1) << 10) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 4) & 1) << 9) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 4) & 1) << 8) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 3) & 1) << 7) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 3) & 1) << 6) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 2) & 1) << 5) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 2) & 1) << 4) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 1) & 1) << 3) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 1) & 1) << 2) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 0) & 1) << 1) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 0) & 1) << 0)) >> 35) & 31)::INTEGER + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 19) & 1) << 39) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 19) & 1) << 38) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 18) & 1) << 37) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 18) & 1) << 36) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 17) & 1) << 35) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 17) & 1) << 34) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 16) & 1) << 33) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 16) & 1) << 32) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 15) & 1) << 31) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 15) & 1) << 30) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 14) & 1) << 29) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 14) & 1) << 28) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 13) & 1) << 27) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 13) & 1) << 26) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 12) & 1) << 25) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 12) & 1) << 24) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 11) & 1) << 23) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 11) & 1) << 22) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 10) & 1) << 21) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 10) & 1) << 20) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 9) & 1) << 19) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 9) & 1) << 18) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 8) & 1) << 17) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 8) & 1) << 16) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 7) & 1) << 15) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 7) & 1) << 14) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 6) & 1) << 13) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 6) & 1) << 12) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 5) & 1) << 11) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 5) & 1) << 10) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 4) & 1) << 9) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 4) & 1) << 8) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 3) & 1) << 7) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 3) & 1) << 6) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 2) & 1) << 5) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 2) & 1) << 4) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 1) & 1) << 3) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 1) & 1) << 2) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 0) & 1) << 1) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 0) & 1) << 0)) >> 30) & 31)::INTEGER + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 19) & 1) << 39) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 19) & 1) << 38) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 18) & 1) << 37) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 18) & 1) << 36) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 17) & 1) << 35) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 17) & 1) << 34) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 16) & 1) << 33) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 16) & 1) << 32) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 15) & 1) << 31) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 15) & 1) << 30) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 14) & 1) << 29) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 14) & 1) << 28) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 13) & 1) << 27) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 13) & 1) << 26) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 12) & 1) << 25) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 12) & 1) << 24) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 11) & 1) << 23) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 11) & 1) << 22) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 10) & 1) << 21) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 10) & 1) << 20) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 9) & 1) << 19) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 9) & 1) << 18) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 8) & 1) << 17) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 8) & 1) << 16) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 7) & 1) << 15) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 7) & 1) << 14) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 6) & 1) << 13) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 6) & 1) << 12) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 5) & 1) << 11) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 5) & 1) << 10) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 4) & 1) << 9) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 4) & 1) << 8) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 3) & 1) << 7) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 3) & 1) << 6) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 2) & 1) << 5) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 2) & 1) << 4) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 1) & 1) << 3) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 1) & 1) << 2) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 0) & 1) << 1) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 0) & 1) << 0)) >> 25) & 31)::INTEGER + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 19) & 1) << 39) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 19) & 1) << 38) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 18) & 1) << 37) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 18) & 1) << 36) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 17) & 1) << 35) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 17) & 1) << 34) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 16) & 1) << 33) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 16) & 1) << 32) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 15) & 1) << 31) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 15) & 1) << 30) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 14) & 1) << 29) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 14) & 1) << 28) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 13) & 1) << 27) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 13) & 1) << 26) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 12) & 1) << 25) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 12) & 1) << 24) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 11) & 1) << 23) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 11) & 1) << 22) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 10) & 1) << 21) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 10) & 1) << 20) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 9) & 1) << 19) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 9) & 1) << 18) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 8) & 1) << 17) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 8) & 1) << 16) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 7) & 1) << 15) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 7) & 1) << 14) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 6) & 1) << 13) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 6) & 1) << 12) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 5) & 1) << 11) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 5) & 1) << 10) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 4) & 1) << 9) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 4) & 1) << 8) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 3) & 1) << 7) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 3) & 1) << 6) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 2) & 1) << 5) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 2) & 1) << 4) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 1) & 1) << 3) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 1) & 1) << 2) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 0) & 1) << 1) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 0) & 1) << 0)) >> 20) & 31)::INTEGER + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 19) & 1) << 39) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 19) & 1) << 38) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 18) & 1) << 37) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 18) & 1) << 36) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 17) & 1) << 35) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 17) & 1) << 34) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 16) & 1) << 33) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 16) & 1) << 32) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 15) & 1) << 31) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 15) & 1) << 30) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 14) & 1) << 29) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 14) & 1) << 28) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 13) & 1) << 27) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 13) & 1) << 26) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 12) & 1) << 25) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 12) & 1) << 24) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 11) & 1) << 23) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 11) & 1) << 22) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 10) & 1) << 21) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 10) & 1) << 20) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 9) & 1) << 19) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 9) & 1) << 18) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 8) & 1) << 17) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 8) & 1) << 16) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 7) & 1) << 15) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 7) & 1) << 14) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 6) & 1) << 13) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 6) & 1) << 12) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 5) & 1) << 11) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 5) & 1) << 10) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 4) & 1) << 9) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 4) & 1) << 8) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 3) & 1) << 7) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 3) & 1) << 6) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 2) & 1) << 5) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 2) & 1) << 4) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 1) & 1) << 3) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 1) & 1) << 2) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 0) & 1) << 1) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 0) & 1) << 0)) >> 15) & 31)::INTEGER + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 19) & 1) << 39) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 19) & 1) << 38) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 18) & 1) << 37) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 18) & 1) << 36) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 17) & 1) << 35) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 17) & 1) << 34) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 16) & 1) << 33) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 16) & 1) << 32) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 15) & 1) << 31) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 15) & 1) << 30) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 14) & 1) << 29) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 14) & 1) << 28) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 13) & 1) << 27) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 13) & 1) << 26) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 12) & 1) << 25) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 12) & 1) << 24) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 11) & 1) << 23) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 11) & 1) << 22) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 10) & 1) << 21) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 10) & 1) << 20) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 9) & 1) << 19) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 9) & 1) << 18) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 8) & 1) << 17) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 8) & 1) << 16) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 7) & 1) << 15) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 7) & 1) << 14) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 6) & 1) << 13) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 6) & 1) << 12) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 5) & 1) << 11) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 5) & 1) << 10) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 4) & 1) << 9) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 4) & 1) << 8) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 3) & 1) << 7) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 3) & 1) << 6) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 2) & 1) << 5) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 2) & 1) << 4) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 1) & 1) << 3) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 1) & 1) << 2) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 0) & 1) << 1) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 0) & 1) << 0)) >> 10) & 31)::INTEGER + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 19) & 1) << 39) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 19) & 1) << 38) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 18) & 1) << 37) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 18) & 1) << 36) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 17) & 1) << 35) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 17) & 1) << 34) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 16) & 1) << 33) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 16) & 1) << 32) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 15) & 1) << 31) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 15) & 1) << 30) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 14) & 1) << 29) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 14) & 1) << 28) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 13) & 1) << 27) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 13) & 1) << 26) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 12) & 1) << 25) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 12) & 1) << 24) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 11) & 1) << 23) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 11) & 1) << 22) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 10) & 1) << 21) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 10) & 1) << 20) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 9) & 1) << 19) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 9) & 1) << 18) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 8) & 1) << 17) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 8) & 1) << 16) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 7) & 1) << 15) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 7) & 1) << 14) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 6) & 1) << 13) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 6) & 1) << 12) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 5) & 1) << 11) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 5) & 1) << 10) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 4) & 1) << 9) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 4) & 1) << 8) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 3) & 1) << 7) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 3) & 1) << 6) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 2) & 1) << 5) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 2) & 1) << 4) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 1) & 1) << 3) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 1) & 1) << 2) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 0) & 1) << 1) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 0) & 1) << 0)) >> 5) & 31)::INTEGER + 1, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 19) & 1) << 39) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 19) & 1) << 38) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 18) & 1) << 37) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 18) & 1) << 36) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 17) & 1) << 35) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 17) & 1) << 34) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 16) & 1) << 33) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 16) & 1) << 32) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 15) & 1) << 31) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 15) & 1) << 30) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 14) & 1) << 29) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 14) & 1) << 28) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 13) & 1) << 27) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 13) & 1) << 26) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 12) & 1) << 25) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 12) & 1) << 24) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 11) & 1) << 23) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 11) & 1) << 22) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 10) & 1) << 21) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 10) & 1) << 20) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 9) & 1) << 19) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 9) & 1) << 18) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 8) & 1) << 17) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 8) & 1) << 16) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 7) & 1) << 15) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 7) & 1) << 14) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 6) & 1) << 13) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 6) & 1) << 12) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 5) & 1) << 11) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 5) & 1) << 10) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 4) & 1) << 9) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 4) & 1) << 8) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 3) & 1) << 7) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 3) & 1) << 6) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 2) & 1) << 5) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 2) & 1) << 4) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 1) & 1) << 3) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 1) & 1) << 2) | ((((least(floor((lng + 180.0) * 1048576.0 / 360.0)::BIGINT, 1048575)) >> 0) & 1) << 1) | ((((least(floor((lat + 90.0) * 1048576.0 / 180.0)::BIGINT, 1048575)) >> 0) & 1) << 0)) >> 0) & 31)::INTEGER + 1, 1) END AS cell FROM (SELECT *, CASE WHEN isfinite(try_cast(trim(longitude) AS DOUBLE)) THEN try_cast(trim(longitude) AS DOUBLE) END AS lng, CASE WHEN isfinite(try_cast(trim(latitude) AS DOUBLE)) THEN try_cast(trim(latitude) AS DOUBLE) END AS lat FROM pings)
), zm AS (
    SELECT p.topic, p."partition", p."offset", z.zone_id, z.kind FROM pts p
    JOIN service_zones z ON p.cell IS NOT NULL AND left(p.cell, length(z.cell)) = lower(z.cell)
)
SELECT topic, "partition", "offset", lng AS longitude, lat AS latitude, cell FROM pts
