-- Riders by the day of their first trip and the days until each later one.
WITH rides AS (
    SELECT DISTINCT trim(userCode) AS rider, try_strptime(begin_time, '%Y%m%d%H%M%S')::DATE AS day
    FROM trip_orders WHERE length(begin_time) = 14 AND try_strptime(begin_time, '%Y%m%d%H%M%S') IS NOT NULL AND userCode IS NOT NULL
), firsts AS (SELECT rider, min(day) AS first_day FROM rides GROUP BY 1
), new AS (SELECT first_day, count(*) AS new_riders FROM firsts GROUP BY 1)
SELECT first_day, (day - first_day)::INTEGER AS days_after, new_riders, count(*) AS riders, count(*) / new_riders AS share
FROM rides JOIN firsts USING (rider) JOIN new USING (first_day) GROUP BY 1, 2, 3
