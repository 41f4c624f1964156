WITH calls AS (
    SELECT DISTINCT call_id, called_at, id_usuario,
           CASE WHEN attempt_states[1] IS DISTINCT FROM '40001' THEN 0
                WHEN attempt_states[2] IS DISTINCT FROM '40001' THEN 1
                WHEN attempt_states[3] IS DISTINCT FROM '40001' THEN 2
                ELSE 3 END AS deadlocks
    FROM activation_calls
    WHERE id_usuario IS NOT NULL
),
entries AS (
    SELECT *, 'WARN' AS nivel, unnest(range(2, deadlocks + 2)) AS attempt FROM calls
    UNION ALL
    SELECT *, 'ERROR', 3 FROM calls WHERE deadlocks = 3
)
SELECT call_id,
       (SELECT greatest(max(id_log), 0) FROM log_errores)
       + row_number() OVER (ORDER BY call_id, nivel DESC, attempt) AS id_log,
       called_at AS fecha_hora,
       'p_actualizar_estado_activo_usuario' AS procedimiento,
       nivel, 1213 AS codigo_sql, '40001' AS estado_sql,
       if(nivel = 'WARN',
          printf('Deadlock al cambiar activo. Intento %d', attempt),
          printf('FALLO DEFINITIVO: No se pudo cambiar activo de usuario %d tras 3 intentos',
                 id_usuario)) AS mensaje_error,
       attempt::INTEGER AS intentos
FROM entries
