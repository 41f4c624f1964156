SELECT id_credencial, usuario_id, credential.estado AS old_estado, 'INACTIVO' AS new_estado
FROM credencial_acceso AS credential
JOIN usuario ON id_usuario = usuario_id
WHERE lower(strip_accents(credential.estado)) = 'activo'
  AND lower(strip_accents(usuario.estado)) = 'inactivo'
