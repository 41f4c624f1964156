WITH per_day AS (
    SELECT CAST(timezone('UTC', ultima_sesion) AS DATE) AS login_day,
           count(*) FILTER (lower(strip_accents(estado)) = 'activo') AS active,
           count(*) FILTER (lower(strip_accents(estado)) = 'inactivo') AS inactive
    FROM credencial_acceso
    WHERE ultima_sesion IS NOT NULL
    GROUP BY login_day
)
SELECT login_day, 'ACTIVO' AS estado, active AS credentials, active > 273 AS over_threshold
FROM per_day
UNION ALL
SELECT login_day, 'INACTIVO', inactive, inactive > 273
FROM per_day
