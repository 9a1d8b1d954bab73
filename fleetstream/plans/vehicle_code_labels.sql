-- Every vehicle with type and status labels by exact code match.
SELECT vehicleCode,
       CASE vehicleType WHEN '1' THEN 'bike' WHEN '2' THEN 'car' END AS type_label,
       CASE vehicleStatus WHEN '0' THEN 'unused' WHEN '1' THEN 'running' WHEN '2' THEN 'in repair'
                          WHEN '9' THEN 'scrapped' END AS status_label
FROM vehicles
