SELECT * EXCLUDE (id_credencial, eliminado, hash_password, salt)
         REPLACE (timezone('UTC', ultima_sesion) AS ultima_sesion)
FROM credencial_acceso
