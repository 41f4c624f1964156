SELECT nombre, apellido, timezone('UTC', ultima_sesion) AS ultima_sesion
FROM usuario
JOIN credencial_acceso ON usuario_id = id_usuario
WHERE credencial_acceso.ultima_sesion
      BETWEEN TIMESTAMPTZ '2025-05-15 04:24:00+00' AND TIMESTAMPTZ '2025-05-15 06:25:00+00'
