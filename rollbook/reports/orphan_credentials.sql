SELECT id_credencial, usuario_id
FROM credencial_acceso
WHERE usuario_id NOT IN (SELECT id_usuario FROM usuario)
