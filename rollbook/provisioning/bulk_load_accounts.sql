WITH numbers AS (
    SELECT row_number() OVER () AS n, TIMESTAMP '2025-10-17 12:00:00' AS load_time FROM usuario
),
slots AS (SELECT *, row_number() OVER (ORDER BY list_pos) - 1 AS slot FROM name_list)
SELECT n AS id_usuario, false AS eliminado,
       lower(nombre || '.' || apellido || '.' || n) AS username, nombre, apellido,
       username || '@example.com' AS email,
       load_time - to_days(n % 730) AS fecha_registro,
       n % 5 != 0 AS activo,
       if(n % 7 = 0, 'INACTIVO', 'ACTIVO') AS estado,
       n AS id_credencial,
       if(n % 7 = 0 OR n % 5 = 0, 'INACTIVO', 'ACTIVO') AS credential_estado,
       date_trunc('day', load_time) - to_days(n % 365) + to_seconds(n % 86400) AS ultima_sesion,
       upper(sha256('pw:' || n)) AS hash_password,
       left(upper(sha256('salt:' || n)), 32) AS salt,
       load_time - to_days(n % 180) AS ultimo_cambio,
       n % 20 = 0 AS requiere_reset
FROM numbers
JOIN slots ON slot = (n - 1) % (SELECT count(*) FROM name_list)
