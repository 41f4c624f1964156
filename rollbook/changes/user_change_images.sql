WITH accepted AS (
    SELECT DISTINCT seq, id_usuario,
           if(kind = 'first_name', new_value, NULL) AS sent_nombre,
           if(kind = 'user_status', new_value, NULL) AS sent_estado
    FROM account_changes
    WHERE kind = 'first_name' AND length(new_value) <= 100
       OR kind = 'user_status' AND lower(strip_accents(new_value)) IN ('activo', 'inactivo')
),
images AS (
    SELECT seq, id_usuario,
           coalesce(lag(sent_nombre IGNORE NULLS) OVER trail, nombre) AS old_nombre,
           coalesce(last_value(sent_nombre IGNORE NULLS) OVER trail, nombre) AS new_nombre,
           coalesce(lag(sent_estado IGNORE NULLS) OVER trail, estado) AS old_estado,
           coalesce(last_value(sent_estado IGNORE NULLS) OVER trail, estado) AS new_estado
    FROM accepted
    JOIN usuario USING (id_usuario)
    WINDOW trail AS (PARTITION BY id_usuario ORDER BY seq)
)
SELECT *, lower(strip_accents(old_estado)) != lower(strip_accents(new_estado)) AS status_changed
FROM images
