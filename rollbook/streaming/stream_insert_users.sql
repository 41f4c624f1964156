SELECT DISTINCT seq, username, nombre, apellido, email, estado, received_at AS fecha_registro
FROM user_batch
WHERE length(username) <= 60 AND length(nombre) <= 100 AND length(apellido) <= 100
  AND length(email) <= 120 AND lower(strip_accents(estado)) IN ('activo', 'inactivo')
QUALIFY seq = min(seq) OVER (PARTITION BY lower(strip_accents(username)))
    AND seq = min(seq) OVER (PARTITION BY lower(strip_accents(email)))
    AND lower(strip_accents(username)) NOT IN (SELECT lower(strip_accents(username)) FROM usuario)
    AND lower(strip_accents(email)) NOT IN (SELECT lower(strip_accents(email)) FROM usuario)
