-- Each rider's verdict and the names of failed rules, in rule order.
SELECT userCode, len(failed) = 0 AS accepted, failed FROM (
    SELECT userCode, list_filter([
        CASE WHEN NOT coalesce(length(trim(userCode)) > 0 AND regexp_full_match(trim(userCode), '[0-9]+'), false) THEN 'code_digits' END,
        CASE WHEN NOT coalesce(length(trim(userCards)) IN (15, 18), false) THEN 'card_length' END,
        CASE WHEN NOT coalesce(regexp_full_match(trim(userCards), '([0-9]+|[0-9]{17}X)'), false) THEN 'card_chars' END,
        CASE WHEN NOT coalesce(userPass IS NOT NULL AND length(trim(userPass)) > 0, false) THEN 'pass_present' END
    ], lambda x: x IS NOT NULL) AS failed
    FROM riders)
