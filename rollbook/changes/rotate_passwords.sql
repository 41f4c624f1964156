WITH judged AS (
    SELECT DISTINCT change.*,
           coalesce(length(new_value) <= 255 AND coalesce(length(new_salt), 0) <= 64, false)
           AND NOT coalesce(lower(strip_accents(credential.estado)) = 'activo'
                            AND lower(strip_accents(usuario.estado)) = 'inactivo',
                            false) AS accepted
    FROM account_changes AS change
    JOIN credencial_acceso AS credential ON usuario_id = change.id_usuario
    LEFT JOIN usuario ON usuario.id_usuario = usuario_id
    WHERE kind = 'password'
),
totals AS (
    SELECT id_usuario AS usuario_id, max(seq) FILTER (accepted) AS seq,
           count(*) FILTER (accepted) AS applied, count(*) FILTER (NOT accepted) AS refused
    FROM judged
    GROUP BY id_usuario
)
SELECT usuario_id,
       if(accepted, new_value, hash_password) AS hash_password,
       if(accepted, new_salt, salt) AS salt,
       if(accepted, changed_at, ultimo_cambio) AS ultimo_cambio,
       if(accepted, false, requiere_reset) AS requiere_reset,
       coalesce(applied, 0) AS applied,
       coalesce(refused, 0) AS refused
FROM credencial_acceso
LEFT JOIN totals USING (usuario_id)
LEFT JOIN judged USING (seq)
