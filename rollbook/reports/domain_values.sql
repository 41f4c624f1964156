WITH found AS (
    SELECT 'usuario.estado' AS column_name, estado AS spelling FROM usuario
    UNION ALL
    SELECT 'credencial_acceso.estado', estado FROM credencial_acceso
    UNION ALL
    SELECT 'usuario.activo', CAST(activo AS VARCHAR) FROM usuario
)
SELECT column_name, min(spelling) AS domain_value
FROM found
GROUP BY column_name, lower(strip_accents(spelling))
