SELECT id_usuario, nombre, apellido, ultimo_cambio
FROM usuario
JOIN credencial_acceso ON usuario_id = id_usuario
ORDER BY ultimo_cambio DESC NULLS LAST, id_usuario
LIMIT 10
