SELECT *
FROM usuario
WHERE list_contains([1, 2], id_usuario)
