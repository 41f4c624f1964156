WITH users AS (
    SELECT id_usuario AS id,
           length(username) <= 60 AND length(nombre) <= 100 AND length(apellido) <= 100
           AND length(email) <= 120 AND lower(strip_accents(estado)) IN ('activo', 'inactivo')
           AND id_usuario = min(id_usuario) OVER (PARTITION BY lower(strip_accents(username)))
           AND id_usuario = min(id_usuario) OVER (PARTITION BY lower(strip_accents(email))) AS kept
    FROM usuario
),
judged AS (
    SELECT 'usuario' AS table_name, id, kept FROM users
    UNION ALL
    SELECT 'credencial_acceso', id_credencial,
           length(hash_password) <= 255 AND coalesce(length(salt), 0) <= 64
           AND lower(strip_accents(estado)) IN ('activo', 'inactivo')
           AND usuario_id IN (SELECT id FROM users WHERE kept)
    FROM credencial_acceso
    UNION ALL
    SELECT 'log_errores', id_log,
           length(procedimiento) <= 100 AND length(nivel) <= 10
           AND coalesce(length(estado_sql), 0) <= 5
    FROM log_errores
)
SELECT table_name, count(*) AS rows_read, count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (NOT kept) AS rows_quarantined, max(id) FILTER (kept) AS max_id
FROM judged
GROUP BY table_name
