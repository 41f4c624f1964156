SELECT id_usuario, username, fecha_registro, estado
FROM usuario
WHERE id_usuario NOT IN (SELECT usuario_id FROM credencial_acceso)
