WITH judged AS (
    SELECT sent.*,
           coalesce(lower(strip_accents(sent.estado)) = 'activo'
                    AND lower(strip_accents(usuario.estado)) = 'inactivo', false) AS coerced
    FROM credential_batch AS sent
    LEFT JOIN usuario ON id_usuario = usuario_id
)
SELECT seq, usuario_id, if(coerced, 'INACTIVO', estado) AS estado, hash_password, salt, coerced
FROM judged
