WITH judged AS (
    SELECT DISTINCT seq, group_id,
           CASE WHEN kind = 'first_name'
                THEN usuario.id_usuario IS NOT NULL
                     AND (new_value IS NULL OR length(new_value) > 100)
                ELSE change.id_usuario IN (SELECT usuario_id FROM credencial_acceso)
                     AND (new_value IS NULL
                          OR lower(strip_accents(new_value)) NOT IN ('activo', 'inactivo')
                          OR lower(strip_accents(new_value)) = 'activo'
                             AND lower(strip_accents(estado)) = 'inactivo')
           END AS fails
    FROM account_changes AS change
    LEFT JOIN usuario ON usuario.id_usuario = change.id_usuario
    WHERE kind IN ('first_name', 'credential_status')
)
SELECT group_id, count(*) AS changes, count(*) FILTER (fails) AS failed,
       min(seq) FILTER (fails) AS first_failed_seq, count(*) FILTER (fails) = 0 AS committed
FROM judged
GROUP BY group_id
