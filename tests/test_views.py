"""Tests for querying registered tables and views with Spark SQL."""

import pytest

from rollbook.reports.views import PUBLIC_USERS, public_users_view, register_all_views
from tests.support.tables import credential, user


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        ("SELECT id_usuario FROM usuario WHERE apellido = 'pena'", 1),
        ("SELECT id_usuario FROM v_usuarios_publico WHERE username = 'USER2'", 2),
        ("SELECT count(DISTINCT estado) FROM usuario", 1),
        ("SELECT salt FROM credencial_acceso WHERE usuario_id = 2", "salt2"),
        ("SELECT count(*) FROM vista_usuarios_requiere_reset", 1),
        ("SELECT count(*) FROM v_credenciales_no_sensible WHERE estado = 'activo'", 1),
        ("SELECT count(*) FROM log_errores", 0),
    ],
)
def test_sql_views_use_same_collation_as_jobs(spark, delivered, statement, expected):
    users = [user(1, apellido="Peña"), user(2, estado="Actívo")]
    register_all_views(
        spark, delivered(usuario=users, credencial_acceso=[credential(2)])
    )
    assert [value for (value,) in spark.sql(statement).collect()] == [expected]


def test_registering_view_replaces_existing_view(spark, delivered):
    public_users_view(spark, delivered(usuario=[user(1)]))
    public_users_view(spark, delivered(usuario=[user(2)]))
    assert spark.table(PUBLIC_USERS).first().id_usuario == 2
