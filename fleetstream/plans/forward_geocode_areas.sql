-- Each listed area with the point of the newest successful forward-geocoder reply of the same name.
WITH r AS (
    SELECT trim(query) AS name, fetched_at, reply_id, try(json(body)) AS j FROM geocoder_replies WHERE kind = 'geo'
), places AS (
    SELECT name, arg_max(lng, (fetched_at, reply_id)) AS lng, arg_max(lat, (fetched_at, reply_id)) AS lat
    FROM (SELECT *, try_cast(json_extract_string(j, '$.result.location.lng') AS DOUBLE) AS lng,
                 try_cast(json_extract_string(j, '$.result.location.lat') AS DOUBLE) AS lat FROM r
          WHERE json_extract_string(j, '$.status') = '0')
    WHERE lng IS NOT NULL AND lat IS NOT NULL GROUP BY name
)
SELECT a.num, trim(a.name) AS name, a.code, a.level, p.lng, p.lat
FROM area_list a LEFT JOIN places p ON trim(a.name) = p.name
