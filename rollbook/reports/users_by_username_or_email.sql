WITH wanted AS (
    SELECT lower(strip_accents(username)) AS text FROM user_batch WHERE username IS NOT NULL
    UNION
    SELECT lower(strip_accents(email)) FROM user_batch WHERE email IS NOT NULL
), compared AS (
    SELECT *,
           lower(strip_accents(username)) IN (SELECT text FROM wanted) AS by_username,
           lower(strip_accents(email)) IN (SELECT text FROM wanted) AS by_email
    FROM usuario
)
SELECT * FROM compared WHERE by_username OR by_email
