WITH steps AS (
    SELECT id_usuario, seq, new_value, lower(strip_accents(new_value)) AS status,
           lower(strip_accents(
               lag(new_value, 1, estado) OVER (PARTITION BY id_usuario ORDER BY seq)
           )) AS old_status
    FROM account_changes
    JOIN usuario USING (id_usuario)
    WHERE kind = 'user_status' AND lower(strip_accents(new_value)) IN ('activo', 'inactivo')
)
SELECT id_usuario, arg_max(new_value, seq) AS estado, max(seq) AS last_seq,
       if(credential.estado IS NOT NULL AND bool_or(status = 'inactivo' AND old_status != status),
          'INACTIVO', credential.estado) AS credential_estado
FROM steps
LEFT JOIN credencial_acceso AS credential ON usuario_id = id_usuario
GROUP BY id_usuario, credential.estado
