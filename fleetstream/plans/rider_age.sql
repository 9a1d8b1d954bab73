-- Riders with birth date from the ID number and completed years at 2026-03-16.
WITH r AS (
    SELECT userCode, trim(userCards) AS c FROM riders
), t AS (
    SELECT userCode, CASE WHEN length(c) = 18 THEN substr(c, 7, 8) WHEN length(c) = 15 THEN '19' || substr(c, 7, 6) END AS s
    FROM r
), b AS (
    SELECT userCode, CASE WHEN regexp_full_match(s, '[0-9]{8}') THEN try_strptime(s, '%Y%m%d')::DATE END AS birth FROM t
)
SELECT userCode, birth,
       CASE WHEN birth IS NOT NULL THEN greatest(2026 - year(birth)
            - CASE WHEN (month(birth), day(birth)) > (3, 16) THEN 1 ELSE 0 END, 0)::INTEGER END AS age
FROM b
