SELECT usuario_id, seq AS last_seq, new_value AS hash_password, new_salt AS salt,
       changed_at AS ultimo_cambio, false AS requiere_reset
FROM account_changes AS change
JOIN credencial_acceso AS credential ON usuario_id = change.id_usuario
LEFT JOIN usuario ON usuario.id_usuario = usuario_id
WHERE kind = 'password' AND length(new_value) <= 255 AND coalesce(length(new_salt), 0) <= 64
  AND NOT coalesce(lower(strip_accents(credential.estado)) = 'activo'
                   AND lower(strip_accents(usuario.estado)) = 'inactivo', false)
QUALIFY row_number() OVER (PARTITION BY usuario_id ORDER BY seq DESC) = 1
