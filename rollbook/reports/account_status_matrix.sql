WITH folded AS (
    SELECT activo, requiere_reset,
           upper(strip_accents(usuario.estado)) AS of_user,
           upper(strip_accents(credencial_acceso.estado)) AS of_credential
    FROM usuario
    LEFT JOIN credencial_acceso ON usuario_id = id_usuario
)
SELECT activo,
       CASE WHEN of_user IN ('ACTIVO', 'INACTIVO') THEN of_user ELSE 'OTHER' END AS user_status,
       CASE WHEN of_credential IS NULL THEN 'NONE'
            WHEN of_credential IN ('ACTIVO', 'INACTIVO') THEN of_credential
            ELSE 'OTHER' END AS credential_status,
       count(*) AS users,
       count(*) FILTER (requiere_reset) AS resets
FROM folded
GROUP BY ALL
