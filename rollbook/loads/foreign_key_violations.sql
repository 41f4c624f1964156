SELECT DISTINCT seq, usuario_id
FROM credential_batch
WHERE usuario_id IS NOT NULL AND usuario_id NOT IN (SELECT id_usuario FROM usuario)
