WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN attempt_states[1] IS DISTINCT FROM '40001' THEN 0
                WHEN attempt_states[2] IS DISTINCT FROM '40001' THEN 1
                WHEN attempt_states[3] IS DISTINCT FROM '40001' THEN 2
                ELSE 3 END AS lost
    FROM activation_calls
)
SELECT date_trunc('hour', called_at) AS hour_start,
       count(*) AS calls,
       sum(lost)::BIGINT AS deadlocks,
       count(*) FILTER (lost = 3) AS exhausted,
       count(nuevo_activo) FILTER (lost < 3 AND attempt_states[lost + 1] = '00000') AS succeeded
FROM calls
GROUP BY hour_start
