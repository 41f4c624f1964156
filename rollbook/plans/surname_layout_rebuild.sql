SELECT min(usuario.apellido) AS apellido, count(*) AS users,
       count(DISTINCT usuario.apellido) AS spellings, min(id_usuario) AS min_id
FROM usuario
GROUP BY lower(strip_accents(usuario.apellido))
