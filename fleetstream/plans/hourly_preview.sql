-- The first ten plays in time with their UTC hour.
WITH plays AS (
    SELECT topic, "partition", "offset",
           json_extract_string(j, '$.video_type') AS "video_type",
           json_extract_string(j, '$.video_duration') AS "video_duration",
           json_extract_string(j, '$.video_duration_play') AS "video_duration_play",
           json_extract_string(j, '$.ad_type') AS "ad_type",
           json_extract_string(j, '$.ad_duration') AS "ad_duration",
           json_extract_string(j, '$.ad_duration_play') AS "ad_duration_play",
           json_extract_string(j, '$.video_produced_area') AS "video_produced_area",
           json_extract_string(j, '$.video_produced_time') AS "video_produced_time",
           json_extract_string(j, '$.video_name') AS "video_name",
           json_extract_string(j, '$.user') AS "user",
           json_extract_string(j, '$.ct') AS "ct",
           CASE WHEN regexp_full_match(json_extract_string(j, '$.ct'), '-?[0-9]{1,18}')
                 AND json_extract_string(j, '$.ct')::BIGINT > 0
                THEN json_extract_string(j, '$.ct')::BIGINT END AS ct_ms,
           strftime(make_timestamp(ct_ms * 1000), '%Y%m%d') AS bdp_day
    FROM (SELECT *, CASE WHEN json_valid(s) THEN CASE WHEN json_type(s) = 'OBJECT' THEN s::JSON END END AS j
          FROM (SELECT *, try(decode(value)) AS s FROM play_messages))
)
SELECT ct, strftime(make_timestamp(ct_ms * 1000), '%Y%m%d%H') AS hour FROM plays WHERE ct_ms IS NOT NULL
ORDER BY ct_ms, video_name NULLS LAST, "user" NULLS LAST LIMIT 10
