WITH batch AS (
    SELECT DISTINCT sent.*, lower(strip_accents(usuario.estado)) AS user_status,
           coalesce(usuario_id IS NOT NULL AND length(hash_password) <= 255
                    AND coalesce(length(salt), 0) <= 64
                    AND lower(strip_accents(sent.estado)) IN ('activo', 'inactivo'),
                    false) AS is_valid
    FROM credential_batch AS sent
    LEFT JOIN usuario ON id_usuario = usuario_id
),
judged AS (
    SELECT *,
           user_status = 'inactivo' AND lower(strip_accents(estado)) = 'activo' AS in_breach,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN user_status IS NULL THEN 'no_user'
                WHEN usuario_id IN (SELECT usuario_id FROM credencial_acceso)
                  OR seq > min(seq) OVER (PARTITION BY is_valid, usuario_id) THEN 'duplicate'
                ELSE 'inserted' END AS outcome
    FROM batch
)
SELECT seq, usuario_id, outcome,
       if(outcome = 'inserted', in_breach, NULL) AS coerced,
       if(outcome = 'inserted', if(in_breach, 'INACTIVO', estado), NULL) AS estado,
       if(outcome = 'inserted',
          (SELECT greatest(max(id_credencial), 0) FROM credencial_acceso)
          + row_number() OVER (PARTITION BY outcome ORDER BY seq), NULL) AS id_credencial
FROM judged
