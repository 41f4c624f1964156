WITH judged AS (
    SELECT DISTINCT seq, change.id_usuario, new_value, credential.estado,
           CASE WHEN usuario_id IS NULL THEN 'no_credential'
                WHEN new_value IS NULL
                  OR lower(strip_accents(new_value)) NOT IN ('activo', 'inactivo') THEN 'invalid'
                WHEN lower(strip_accents(new_value)) = 'activo'
                 AND lower(strip_accents(usuario.estado)) = 'inactivo' THEN 'refused'
                ELSE 'applied' END AS outcome
    FROM account_changes AS change
    LEFT JOIN credencial_acceso AS credential ON usuario_id = change.id_usuario
    LEFT JOIN usuario ON usuario.id_usuario = change.id_usuario
    WHERE kind = 'credential_status'
)
SELECT seq, id_usuario, outcome,
       coalesce(last_value(if(outcome = 'applied', new_value, NULL) IGNORE NULLS)
                    OVER (PARTITION BY id_usuario ORDER BY seq),
                estado) AS estado_after
FROM judged
