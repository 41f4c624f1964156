WITH judged AS (
    SELECT DISTINCT call_id, id_usuario, nuevo_activo,
           coalesce(nuevo_activo IS NOT NULL
                    AND (attempt_states[:1] IS NOT DISTINCT FROM ['00000']
                         OR attempt_states[:2] IS NOT DISTINCT FROM ['40001', '00000']
                         OR attempt_states[:3] IS NOT DISTINCT FROM ['40001', '40001', '00000']),
                    false) AS accepted
    FROM activation_calls
)
SELECT id_usuario,
       coalesce(arg_max(nuevo_activo, call_id) FILTER (accepted), usuario.activo) AS activo,
       estado,
       count(*) FILTER (accepted) AS succeeded,
       count(*) FILTER (NOT accepted) AS failed
FROM usuario
LEFT JOIN judged USING (id_usuario)
GROUP BY id_usuario, usuario.activo, estado
