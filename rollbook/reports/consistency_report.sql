SELECT 'users' AS check_name, count(*) AS check_value FROM usuario
UNION ALL
SELECT 'credentials', count(*) FROM credencial_acceso
UNION ALL
SELECT 'orphan_credentials', count(*)
FROM credencial_acceso
WHERE usuario_id NOT IN (SELECT id_usuario FROM usuario)
UNION ALL
SELECT 'user_statuses', count(DISTINCT lower(strip_accents(estado))) FROM usuario
UNION ALL
SELECT 'credential_statuses', count(DISTINCT lower(strip_accents(estado))) FROM credencial_acceso
UNION ALL
SELECT 'activo_values', count(DISTINCT activo) FROM usuario
UNION ALL
SELECT 'blank_names', count(*)
FROM usuario
WHERE coalesce(length(nombre) * length(apellido), 0) = 0
