WITH accepted AS (
    SELECT DISTINCT seq, usuario_id, changed_at
    FROM account_changes AS change
    JOIN credencial_acceso AS credential ON usuario_id = change.id_usuario
    LEFT JOIN usuario ON usuario.id_usuario = usuario_id
    WHERE kind = 'login'
      AND NOT coalesce(lower(strip_accents(credential.estado)) = 'activo'
                       AND lower(strip_accents(usuario.estado)) = 'inactivo', false)
)
SELECT usuario_id,
       greatest(timezone('UTC', max(ultima_sesion)), max(changed_at)) AS ultima_sesion,
       count(seq) AS logins
FROM credencial_acceso
LEFT JOIN accepted USING (usuario_id)
GROUP BY usuario_id
