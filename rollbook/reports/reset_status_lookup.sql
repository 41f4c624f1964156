SELECT id_usuario, requiere_reset
FROM usuario
JOIN credencial_acceso ON usuario_id = id_usuario
WHERE id_usuario = 2
