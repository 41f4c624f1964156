WITH attempts AS (
    SELECT DISTINCT seq, id_usuario, changed_at, estado
    FROM account_changes
    JOIN usuario USING (id_usuario)
    WHERE kind = 'credential_status' AND lower(strip_accents(new_value)) = 'activo'
      AND id_usuario IN (SELECT usuario_id FROM credencial_acceso)
),
statuses AS (
    SELECT DISTINCT id_usuario AS changed_user, seq AS status_seq, new_value
    FROM account_changes
    WHERE kind = 'user_status' AND lower(strip_accents(new_value)) IN ('activo', 'inactivo')
)
SELECT seq, id_usuario, changed_at, status_seq
FROM attempts
ASOF LEFT JOIN statuses ON id_usuario = changed_user AND seq > status_seq
WHERE lower(strip_accents(coalesce(new_value, estado))) = 'inactivo'
