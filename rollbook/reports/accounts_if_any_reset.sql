SELECT username, email, requiere_reset, ultimo_cambio
FROM usuario
JOIN credencial_acceso ON usuario_id = id_usuario
WHERE (SELECT bool_or(requiere_reset) FROM credencial_acceso)
