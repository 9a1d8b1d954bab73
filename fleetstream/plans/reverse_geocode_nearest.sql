-- Brute force: each trip start against every gazetteer place; nearest within 500 m.
WITH places AS (
    SELECT DISTINCT CASE WHEN isfinite(try_cast(trim(longitude) AS DOUBLE)) THEN try_cast(trim(longitude) AS DOUBLE) END AS plng,
           CASE WHEN isfinite(try_cast(trim(latitude) AS DOUBLE)) THEN try_cast(trim(latitude) AS DOUBLE) END AS plat,
           trim(adcode) AS adcode, trim(province) AS province, trim(district) AS district, trim(address) AS address
    FROM gazetteer
), p AS (SELECT * FROM places WHERE plng IS NOT NULL AND plat IS NOT NULL AND adcode <> '[]'
), t AS (
    SELECT orderCode, CASE WHEN isfinite(try_cast(trim(longitude) AS DOUBLE)) THEN try_cast(trim(longitude) AS DOUBLE) END AS lng,
           CASE WHEN isfinite(try_cast(trim(latitude) AS DOUBLE)) THEN try_cast(trim(latitude) AS DOUBLE) END AS lat
    FROM trip_orders
), c AS (
    SELECT t.orderCode, p.*,
           2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(p.plat - t.lat) / 2), 2)
               + cos(radians(t.lat)) * cos(radians(p.plat)) * pow(sin(radians(p.plng - t.lng) / 2), 2)))) AS d
    FROM t JOIN p ON abs(p.plat - t.lat) < 0.01
), best AS (
    SELECT orderCode, arg_min({'adcode': adcode, 'province': province, 'district': district, 'address': address, 'd': d}, (d, adcode, address, plng, plat)) AS b
    FROM c WHERE d <= 500 GROUP BY orderCode
)
SELECT t.orderCode, b.adcode, b.province, b.district, b.address, b.d AS distance_m
FROM t LEFT JOIN (SELECT orderCode, b.adcode, b.province, b.district, b.address, b.d FROM best) b USING (orderCode)
