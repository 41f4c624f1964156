WITH first_of_username AS (
    SELECT *
    FROM user_batch
    WHERE length(username) <= 60 AND length(nombre) <= 100 AND length(apellido) <= 100
      AND length(email) <= 120 AND lower(strip_accents(estado)) IN ('activo', 'inactivo')
      AND lower(strip_accents(username)) NOT IN (SELECT lower(strip_accents(username)) FROM usuario)
    QUALIFY row_number() OVER (PARTITION BY lower(strip_accents(username)) ORDER BY seq) = 1
)
SELECT username, nombre, apellido, email, estado, activo, eliminado, fecha_registro,
       NULL::BIGINT AS source_seq
FROM usuario
UNION ALL
SELECT username, nombre, apellido, email, estado, true, false, received_at, seq
FROM first_of_username
WHERE lower(strip_accents(email)) NOT IN (SELECT lower(strip_accents(email)) FROM usuario)
QUALIFY row_number() OVER (PARTITION BY lower(strip_accents(email)) ORDER BY seq) = 1
