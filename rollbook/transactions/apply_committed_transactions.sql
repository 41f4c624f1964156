WITH writes AS (
    SELECT id_usuario, tx_id, row_number() OVER (ORDER BY ended_at, tx_id, seq) AS turn,
           if(kind = 'set_name', nombre, NULL) AS new_nombre,
           if(kind = 'set_active', activo, NULL) AS new_activo
    FROM txn_statements
    JOIN txn_headers USING (tx_id)
    WHERE outcome = 'COMMIT' AND ended_at IS NOT NULL
      AND (kind = 'set_name' AND length(nombre) <= 100
           OR kind = 'set_active' AND activo IS NOT NULL)
)
SELECT id_usuario,
       coalesce(arg_max(new_nombre, turn), usuario.nombre) AS nombre,
       coalesce(arg_max(new_activo, turn), usuario.activo) AS activo,
       arg_max(tx_id, turn) AS last_tx_id
FROM usuario
LEFT JOIN writes USING (id_usuario)
GROUP BY id_usuario, usuario.nombre, usuario.activo
