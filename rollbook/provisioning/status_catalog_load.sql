SELECT id_estado::BIGINT AS id_estado, nombre_estado,
       (SELECT count(*) FROM usuario WHERE upper(strip_accents(estado)) = nombre_estado) AS users,
       (SELECT count(*) FROM credencial_acceso
        WHERE upper(strip_accents(estado)) = nombre_estado) AS credentials
FROM (VALUES (1, 'ACTIVO'), (2, 'INACTIVO')) AS statuses(id_estado, nombre_estado)
