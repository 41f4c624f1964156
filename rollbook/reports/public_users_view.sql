SELECT * EXCLUDE (eliminado, fecha_registro, estado)
FROM usuario
