SELECT *
FROM log_errores
WHERE lower(strip_accents(procedimiento)) = 'p_actualizar_estado_activo_usuario'
ORDER BY id_log DESC
LIMIT 5
