SELECT *
FROM usuario
WHERE activo AND lower(strip_accents(estado)) = 'inactivo'
