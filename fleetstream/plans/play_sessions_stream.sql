-- Viewing sessions: runs of a user's plays at most 30 minutes apart that ended 30 minutes and 10 seconds before the latest play.
WITH plays AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "timestamp" AS t, json_extract_string(j, '$.user') AS "user",
           json_extract_string(j, '$.video_name') AS video,
           try_cast(trim(json_extract_string(j, '$.video_duration_play')) AS DECIMAL(38,9)) AS w
    FROM (SELECT *, CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s::JSON END END AS j
          FROM (SELECT *, try(decode(value)) AS s FROM play_messages WHERE topic = 'video-play'))
    WHERE json_extract_string(j, '$.user') IS NOT NULL
), runs AS (
    SELECT *, sum(CASE WHEN t <= before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY "user" ORDER BY t ROWS UNBOUNDED PRECEDING) AS run
    FROM (SELECT *, lag(t) OVER (PARTITION BY "user" ORDER BY t) AS before FROM plays)
)
SELECT "user", min(t) AS session_start, max(t) AS session_end, count(*) AS plays, count(DISTINCT video) AS videos,
       coalesce(sum(CASE WHEN w >= 0 THEN w END), 0)::DOUBLE AS watch_seconds
FROM runs GROUP BY "user", run
HAVING max(t) <= (SELECT max(t) FROM plays) - INTERVAL '30 minutes 10 seconds'
