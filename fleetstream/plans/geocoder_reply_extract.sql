-- Typed fields of every cached geocoder reply by JSON path.
WITH r AS (SELECT *, try(json(body)) AS j FROM geocoder_replies)
SELECT reply_id, kind, json_extract_string(j, '$.status') AS status,
       CASE WHEN kind = 'regeo' AND json_extract_string(j, '$.regeocode.addressComponent.adcode') <> '[]'
            THEN json_extract_string(j, '$.regeocode.addressComponent.adcode') END AS adcode,
       CASE WHEN kind = 'regeo' AND json_extract_string(j, '$.regeocode.addressComponent.province') <> '[]'
            THEN json_extract_string(j, '$.regeocode.addressComponent.province') END AS province,
       CASE WHEN kind = 'regeo' AND json_extract_string(j, '$.regeocode.addressComponent.district') <> '[]'
            THEN json_extract_string(j, '$.regeocode.addressComponent.district') END AS district,
       CASE WHEN kind = 'regeo' AND json_extract_string(j, '$.regeocode.formatted_address') <> '[]'
            THEN json_extract_string(j, '$.regeocode.formatted_address') END AS address,
       CASE WHEN kind = 'geo' THEN try_cast(json_extract_string(j, '$.result.location.lng') AS DOUBLE) END AS lng,
       CASE WHEN kind = 'geo' THEN try_cast(json_extract_string(j, '$.result.location.lat') AS DOUBLE) END AS lat
FROM r
