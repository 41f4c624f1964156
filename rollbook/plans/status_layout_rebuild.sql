WITH entries AS (
    SELECT 'ix_usuario_activo' AS index_name, CAST(activo AS VARCHAR) AS spelling, id_usuario AS id
    FROM usuario
    UNION ALL
    SELECT 'ix_usuario_estado', estado, id_usuario FROM usuario
    UNION ALL
    SELECT 'ix_cred_estado', estado, id_credencial FROM credencial_acceso
)
SELECT index_name, min(spelling) AS key_value,
       count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM entries
GROUP BY index_name, lower(strip_accents(spelling))
