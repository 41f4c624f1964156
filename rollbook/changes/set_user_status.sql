WITH accepted AS (
    SELECT DISTINCT id_usuario, seq, new_value, lower(strip_accents(new_value)) AS status
    FROM account_changes
    WHERE kind = 'user_status' AND lower(strip_accents(new_value)) IN ('activo', 'inactivo')
),
steps AS (
    SELECT id_usuario, estado, seq, new_value, status,
           lag(status, 1, lower(strip_accents(estado)))
               OVER (PARTITION BY id_usuario ORDER BY seq) AS old_status
    FROM usuario
    LEFT JOIN accepted USING (id_usuario)
),
users AS (
    SELECT id_usuario, coalesce(arg_max(new_value, seq), min(estado)) AS estado,
           count(*) FILTER (status = 'inactivo' AND old_status != 'inactivo') AS deactivations
    FROM steps
    GROUP BY id_usuario
)
SELECT users.*,
       if(deactivations > 0 AND usuario_id IS NOT NULL,
          'INACTIVO', credential.estado) AS credential_estado
FROM users
LEFT JOIN credencial_acceso AS credential ON usuario_id = id_usuario
