-- Gazetteer rows trimmed, '[]' as empty, twice.
SELECT longitude, latitude, adcode, province, district, address FROM (
    SELECT CASE WHEN trim(longitude) = '[]' THEN '' ELSE trim(longitude) END AS longitude,
           CASE WHEN trim(latitude) = '[]' THEN '' ELSE trim(latitude) END AS latitude,
           CASE WHEN trim(adcode) = '[]' THEN '' ELSE trim(adcode) END AS adcode,
           CASE WHEN trim(province) = '[]' THEN '' ELSE trim(province) END AS province,
           CASE WHEN trim(district) = '[]' THEN '' ELSE trim(district) END AS district,
           CASE WHEN trim(address) = '[]' THEN '' ELSE trim(address) END AS address
    FROM gazetteer) g CROSS JOIN (VALUES (1), (2)) t(k)
