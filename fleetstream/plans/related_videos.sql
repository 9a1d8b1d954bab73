-- Every pair of videos that a user played, counted once per user.
WITH plays AS (
    SELECT DISTINCT json_extract_string(j, '$.user') AS u, json_extract_string(j, '$.video_name') AS video
    FROM (SELECT CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s::JSON END END AS j
          FROM (SELECT try(decode(value)) AS s FROM play_messages))
    WHERE json_extract_string(j, '$.user') IS NOT NULL AND json_extract_string(j, '$.video_name') IS NOT NULL
), shared AS (
    SELECT a.video AS video_name, b.video AS related_name, count(*) AS shared_users
    FROM plays a JOIN plays b ON a.u = b.u AND a.video <> b.video GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY video_name ORDER BY shared_users DESC, related_name)::INTEGER AS rank FROM shared
)
SELECT video_name, rank, related_name, shared_users, users
FROM ranked JOIN (SELECT video AS video_name, count(*) AS users FROM plays GROUP BY 1) USING (video_name) WHERE rank <= 10
