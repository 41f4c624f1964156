WITH accepted AS (
    SELECT id_usuario, seq,
           if(kind = 'first_name', new_value, NULL) AS new_nombre,
           if(kind = 'user_status', new_value, NULL) AS new_estado,
           seq <= (SELECT max(seq) FROM account_changes
                   WHERE changed_at <= TIMESTAMP '2025-11-01') AS within_cut
    FROM account_changes
    WHERE kind = 'first_name' AND length(new_value) <= 100
       OR kind = 'user_status' AND lower(strip_accents(new_value)) IN ('activo', 'inactivo')
)
SELECT id_usuario,
       coalesce(arg_max(new_nombre, seq) FILTER (within_cut), nombre) AS nombre_at_cut,
       coalesce(arg_max(new_estado, seq) FILTER (within_cut), estado) AS estado_at_cut,
       coalesce(arg_max(new_nombre, seq), nombre) AS nombre_latest,
       coalesce(arg_max(new_estado, seq), estado) AS estado_latest
FROM usuario
LEFT JOIN accepted USING (id_usuario)
GROUP BY id_usuario, nombre, estado
