SELECT lookup_key, id_credencial, eliminado, usuario_id, estado,
       ultima_sesion AT TIME ZONE 'UTC' AS ultima_sesion,
       hash_password, salt, ultimo_cambio, requiere_reset
FROM (
    SELECT 'id_credencial' AS lookup_key, * FROM credencial_acceso WHERE id_credencial = 1
    UNION ALL
    SELECT 'usuario_id', * FROM credencial_acceso WHERE usuario_id = 1
)
