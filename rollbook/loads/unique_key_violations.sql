WITH sent AS (
    SELECT 'uq_usuario_username' AS constraint_name, seq, lower(strip_accents(username)) AS cell
    FROM user_batch
    UNION
    SELECT 'uq_usuario_email', seq, lower(strip_accents(email)) FROM user_batch
    UNION
    SELECT 'uq_credencial_usuario', seq, usuario_id::VARCHAR FROM credential_batch
),
held AS (
    SELECT 'uq_usuario_username' AS constraint_name, lower(strip_accents(username)) AS cell,
           min(id_usuario) AS stored_id
    FROM usuario GROUP BY ALL
    UNION ALL
    SELECT 'uq_usuario_email', lower(strip_accents(email)), min(id_usuario)
    FROM usuario GROUP BY ALL
    UNION ALL
    SELECT 'uq_credencial_usuario', usuario_id::VARCHAR, min(id_credencial)
    FROM credencial_acceso GROUP BY ALL
)
SELECT constraint_name, seq, stored_id,
       min(seq) OVER (PARTITION BY constraint_name, cell) AS first_seq
FROM sent
LEFT JOIN held USING (constraint_name, cell)
WHERE cell IS NOT NULL
QUALIFY stored_id IS NOT NULL OR first_seq < seq
