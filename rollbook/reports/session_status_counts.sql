SELECT min(estado) AS estado, count(*) AS credentials
FROM credencial_acceso
WHERE ultima_sesion
      BETWEEN TIMESTAMPTZ '2025-05-20 00:00:00+00' AND TIMESTAMPTZ '2025-05-20 23:59:59+00'
GROUP BY lower(strip_accents(credencial_acceso.estado))
HAVING count(*) > 273
