SELECT id_usuario, nombre, apellido, email, requiere_reset
FROM usuario
JOIN credencial_acceso ON usuario_id = id_usuario
