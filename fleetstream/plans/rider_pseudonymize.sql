-- Riders with md5 of the ID card and SHA-256 of the password.
SELECT userCode, md5(userCards) AS card_md5, sha256(userPass) AS pass_sha256, ctTime FROM riders
