WITH batch AS (
    SELECT DISTINCT *,
           lower(strip_accents(username)) AS username_key,
           lower(strip_accents(email)) AS email_key,
           coalesce(length(username) <= 60 AND length(nombre) <= 100 AND length(apellido) <= 100
                    AND length(email) <= 120
                    AND lower(strip_accents(estado)) IN ('activo', 'inactivo'), false) AS is_valid
    FROM user_batch
),
judged AS (
    SELECT *,
           is_valid
           AND seq = min(seq) OVER (PARTITION BY is_valid, username_key)
           AND seq = min(seq) OVER (PARTITION BY is_valid, email_key)
           AND username_key NOT IN (SELECT lower(strip_accents(username)) FROM usuario)
           AND email_key NOT IN (SELECT lower(strip_accents(email)) FROM usuario) AS inserted
    FROM batch
)
SELECT seq,
       CASE WHEN inserted THEN 'inserted'
            WHEN is_valid THEN 'duplicate'
            ELSE 'invalid' END AS outcome,
       username, email, estado,
       if(inserted, (SELECT greatest(max(id_usuario), 0) FROM usuario)
                    + row_number() OVER (PARTITION BY inserted ORDER BY seq), NULL) AS id_usuario,
       if(inserted, true, NULL) AS activo,
       if(inserted, false, NULL) AS eliminado,
       if(inserted, received_at, NULL) AS fecha_registro
FROM judged
