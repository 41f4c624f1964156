WITH statuses AS (
    SELECT id_usuario, estado, NULL::BIGINT AS from_seq, fecha_registro AS valid_from FROM usuario
    UNION
    SELECT id_usuario, new_value, seq, changed_at
    FROM account_changes
    WHERE kind = 'user_status' AND lower(strip_accents(new_value)) IN ('activo', 'inactivo')
      AND id_usuario IN (SELECT id_usuario FROM usuario)
),
periods AS (
    SELECT *
    FROM statuses
    QUALIFY lower(strip_accents(estado)) IS DISTINCT FROM
            lag(lower(strip_accents(estado)))
                OVER (PARTITION BY id_usuario ORDER BY from_seq NULLS FIRST)
)
SELECT id_usuario, row_number() OVER history - 1 AS version, estado, from_seq, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM periods
WINDOW history AS (PARTITION BY id_usuario ORDER BY from_seq NULLS FIRST)
