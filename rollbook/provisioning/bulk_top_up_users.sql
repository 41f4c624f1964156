WITH numbers AS (SELECT row_number() OVER () AS n FROM usuario),
slots AS (SELECT *, row_number() OVER (ORDER BY list_pos) - 1 AS slot FROM name_list),
candidates AS (
    SELECT n, lower(nombre || '.' || apellido || '.' || n) AS username, nombre, apellido,
           username || '@example.com' AS email
    FROM numbers
    JOIN slots ON slot = (n - 1) % (SELECT count(*) FROM name_list)
)
SELECT n,
       (SELECT greatest(max(id_usuario), 0) FROM usuario)
       + row_number() OVER (ORDER BY n) AS id_usuario,
       false AS eliminado, username, nombre, apellido, email,
       TIMESTAMP '2025-10-17 12:00:00' - to_days(n % 730) AS fecha_registro,
       n % 5 != 0 AS activo,
       if(n % 7 = 0, 'INACTIVO', 'ACTIVO') AS estado
FROM candidates
WHERE lower(strip_accents(username)) NOT IN (SELECT lower(strip_accents(username)) FROM usuario)
  AND lower(strip_accents(email)) NOT IN (SELECT lower(strip_accents(email)) FROM usuario)
