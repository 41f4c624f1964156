SELECT *
FROM usuario
WHERE lower(strip_accents(apellido)) IN ('castro', 'velmunez')
