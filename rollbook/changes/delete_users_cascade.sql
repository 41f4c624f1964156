SELECT coalesce(usuario.id_usuario, usuario_id) AS id_usuario, username, id_credencial
FROM usuario
FULL JOIN credencial_acceso ON usuario_id = usuario.id_usuario
WHERE NOT EXISTS (
    SELECT 1 FROM key_changes WHERE kind = 'delete' AND key_changes.id_usuario = usuario.id_usuario
)
