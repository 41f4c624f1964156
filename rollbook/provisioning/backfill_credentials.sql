SELECT (SELECT greatest(max(id_credencial), 0) FROM credencial_acceso)
       + row_number() OVER (ORDER BY id_usuario) AS id_credencial,
       false AS eliminado,
       id_usuario AS usuario_id,
       if(lower(strip_accents(estado)) = 'inactivo' OR id_usuario % 5 = 0,
          'INACTIVO', 'ACTIVO') AS estado,
       TIMESTAMP '2025-10-17' - to_days(id_usuario % 365)
       + to_seconds(id_usuario % 86400) AS ultima_sesion,
       upper(sha256('pw:' || id_usuario)) AS hash_password,
       left(upper(sha256('salt:' || id_usuario)), 32) AS salt,
       TIMESTAMP '2025-10-17 12:00:00' - to_days(id_usuario % 180) AS ultimo_cambio,
       id_usuario % 20 = 0 AS requiere_reset
FROM usuario
ANTI JOIN credencial_acceso ON credencial_acceso.usuario_id = id_usuario
