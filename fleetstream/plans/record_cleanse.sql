-- Rider codes and ID numbers without white space; numeric codes zero-padded to 10.
SELECT userCode, user_code, upper(regexp_replace(userCards, '\s+', '', 'g')) AS card,
       CASE WHEN regexp_full_match(user_code, '[0-9]+') AND length(user_code) < 10 THEN lpad(user_code, 10, '0')
            ELSE user_code END AS code_padded
FROM (SELECT *, regexp_replace(userCode, '\s+', '', 'g') AS user_code FROM riders)
