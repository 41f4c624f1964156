WITH batch AS (
    SELECT DISTINCT sent.*,
           lower(strip_accents(usuario.estado)) = 'inactivo'
           AND lower(strip_accents(sent.estado)) = 'activo' AS in_breach
    FROM credential_batch AS sent
    JOIN usuario ON id_usuario = usuario_id
    WHERE length(hash_password) <= 255 AND coalesce(length(salt), 0) <= 64
      AND lower(strip_accents(sent.estado)) IN ('activo', 'inactivo')
),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY usuario_id ORDER BY seq NULLS FIRST) AS version
    FROM (
        SELECT usuario_id, estado, hash_password, salt, NULL AS seq, false AS in_breach
        FROM credencial_acceso
        UNION ALL
        SELECT usuario_id, estado, hash_password, salt, seq, in_breach FROM batch
    )
)
SELECT usuario_id, if(in_breach, 'INACTIVO', estado) AS estado, hash_password, salt,
       count(seq) OVER credential = count(*) OVER credential AS inserted,
       count(*) OVER credential - 1 AS updates
FROM versions
WHERE version = 1 OR NOT in_breach
WINDOW credential AS (PARTITION BY usuario_id)
QUALIFY version = max(version) OVER credential
