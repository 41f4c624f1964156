SELECT coalesce(u.id_usuario, c.usuario_id) AS id_usuario, u.* EXCLUDE (id_usuario),
       c.id_credencial, c.eliminado AS credential_eliminado, c.estado AS credential_estado,
       c.ultima_sesion AT TIME ZONE 'UTC' AS ultima_sesion,
       c.hash_password, c.salt, c.ultimo_cambio, c.requiere_reset
FROM usuario u
FULL JOIN credencial_acceso c ON c.usuario_id = u.id_usuario
