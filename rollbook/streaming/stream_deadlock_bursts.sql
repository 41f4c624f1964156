WITH deadlocked AS (
    SELECT DISTINCT * FROM activation_calls
    WHERE id_usuario IS NOT NULL AND attempt_states[1] = '40001'
),
paced AS (
    SELECT *,
           called_at > lag(called_at) OVER (PARTITION BY id_usuario ORDER BY called_at)
                       + INTERVAL 600 SECOND AS after_pause
    FROM deadlocked
),
grouped AS (
    SELECT *,
           count(*) FILTER (after_pause)
               OVER (PARTITION BY id_usuario ORDER BY called_at) AS incident
    FROM paced
)
SELECT id_usuario, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS calls,
       count(*) FILTER (attempt_states[2] = '40001' AND attempt_states[3] = '40001') AS exhausted
FROM grouped
GROUP BY id_usuario, incident
