-- Every rider row exactly twice.
SELECT userCode, userCards, userPass, ctTime FROM riders CROSS JOIN (VALUES (1), (2)) t(k)
