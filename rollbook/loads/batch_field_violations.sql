WITH cells AS (
    SELECT 'user_batch' AS table_name, seq,
           unnest(['username', 'nombre', 'apellido', 'email', 'estado']) AS column_name,
           unnest([username, nombre, apellido, email, estado]) AS cell,
           unnest([60, 100, 100, 120, 15]) AS max_length
    FROM user_batch
    UNION
    SELECT 'credential_batch', seq,
           unnest(['usuario_id', 'estado', 'hash_password', 'salt']),
           unnest([usuario_id::VARCHAR, estado, hash_password, salt]),
           unnest([NULL, 15, 255, 64])
    FROM credential_batch
),
findings AS (
    SELECT *, 'not_null' AS rule FROM cells WHERE cell IS NULL AND column_name != 'salt'
    UNION ALL
    SELECT *, 'length' FROM cells WHERE length(cell) > max_length
    UNION ALL
    SELECT *, 'status' FROM cells
    WHERE column_name = 'estado' AND lower(strip_accents(cell)) NOT IN ('activo', 'inactivo')
)
SELECT table_name, seq, column_name, rule, length(cell)::INTEGER AS value_length
FROM findings
