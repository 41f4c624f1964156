WITH first_of_user AS (
    SELECT id_usuario, min(seq) AS seq, arg_min(new_id, key_changes.seq) AS new_id
    FROM key_changes
    WHERE kind = 'rekey'
      AND id_usuario IN (SELECT id_usuario FROM usuario)
      AND key_changes.new_id NOT IN (SELECT id_usuario FROM usuario
                                     UNION ALL
                                     SELECT usuario_id FROM credencial_acceso)
    GROUP BY id_usuario
),
kept AS (SELECT new_id, arg_min(id_usuario, seq) AS moved_id FROM first_of_user GROUP BY new_id)
SELECT usuario.id_usuario AS old_id,
       coalesce(new_id, usuario.id_usuario) AS id_usuario,
       id_credencial,
       if(id_credencial IS NULL, NULL, coalesce(new_id, credential.usuario_id)) AS usuario_id
FROM usuario
LEFT JOIN kept ON moved_id = usuario.id_usuario
LEFT JOIN credencial_acceso AS credential ON credential.usuario_id = usuario.id_usuario
