SELECT id_usuario, username,
       coalesce(length(nombre), 0) = 0 AS blank_nombre,
       coalesce(length(apellido), 0) = 0 AS blank_apellido
FROM usuario
WHERE blank_nombre OR blank_apellido
