WITH named AS (
    SELECT CAST(fecha_hora AS DATE) AS log_day, estado_sql, intentos,
           min(procedimiento) OVER (PARTITION BY lower(strip_accents(procedimiento))) AS routine,
           min(nivel) OVER (PARTITION BY lower(strip_accents(nivel))) AS severity
    FROM log_errores
)
SELECT log_day, routine AS procedimiento, severity AS nivel,
       count(*) AS entries,
       count(*) FILTER (estado_sql = '40001') AS deadlocks,
       max(intentos) AS max_intentos
FROM named
GROUP BY ALL
