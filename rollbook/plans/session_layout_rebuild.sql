WITH logins AS (SELECT timezone('UTC', ultima_sesion) AS login FROM credencial_acceso)
SELECT coalesce(strftime(login, '%Y-%m-%d'), 'never') AS login_day,
       count(*) AS credentials, min(login) AS first_login, max(login) AS last_login
FROM logins
GROUP BY login_day
