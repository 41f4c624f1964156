SELECT usuario.id_usuario,
       coalesce(arg_max(new_value, seq), usuario.nombre) AS nombre,
       max(seq) AS last_seq
FROM usuario
LEFT JOIN account_changes AS change
       ON change.id_usuario = usuario.id_usuario
      AND kind = 'first_name' AND length(new_value) <= 100
GROUP BY usuario.id_usuario, usuario.nombre
