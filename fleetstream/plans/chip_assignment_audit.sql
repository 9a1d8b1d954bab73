WITH said AS (
    SELECT chipCode, vehicleCode, TRUE AS v, FALSE AS c FROM vehicles
    UNION ALL SELECT chipCode, vehicleCode, FALSE, TRUE FROM chips
), fittings AS (
    SELECT chipCode, vehicleCode, bool_or(v) AS in_vehicles, bool_or(c) AS in_chips
    FROM said WHERE chipCode IS NOT NULL AND vehicleCode IS NOT NULL GROUP BY ALL
)
SELECT chipCode, vehicleCode, in_vehicles, in_chips,
       (SELECT any_value(CASE chipStatus WHEN '0' THEN 'unused' WHEN '1' THEN 'running' WHEN '9' THEN 'scrapped' END)
        FROM chips s WHERE s.chipCode = f.chipCode) AS chip_status,
       count(*) OVER (PARTITION BY chipCode) - 1 AS other_vehicles,
       count(*) OVER (PARTITION BY vehicleCode) - 1 AS other_chips,
       (SELECT count(*) FROM trip_orders t WHERE t.vehicleCode = f.vehicleCode) AS trips
FROM fittings f
