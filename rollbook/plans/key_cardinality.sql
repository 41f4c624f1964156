WITH cells AS (
    SELECT 'usuario' AS table_name,
           unnest(['id_usuario', 'username', 'email', 'activo', 'estado', 'apellido'])
               AS column_name,
           unnest([id_usuario::VARCHAR, username, email, activo::VARCHAR, estado, apellido]) AS cell
    FROM usuario
    UNION ALL
    SELECT 'credencial_acceso',
           unnest(['id_credencial', 'usuario_id', 'estado', 'ultima_sesion']),
           unnest([id_credencial::VARCHAR, usuario_id::VARCHAR, estado, ultima_sesion::VARCHAR])
    FROM credencial_acceso
)
SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) - count(cell) AS null_count,
       count(DISTINCT lower(strip_accents(cell))) AS distinct_count
FROM cells
GROUP BY ALL
