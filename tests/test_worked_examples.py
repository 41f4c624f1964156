"""Tests for reports and audit trails using small datasets and hand-computed expected results."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest

from rollbook.jobs import JOBS
from tests.support.tables import (
    NOON,
    change,
    credential,
    make_txn_header,
    new_credential,
    make_signup,
    make_txn_statement,
    user,
)

PROCEDURE = "p_actualizar_estado_activo_usuario"


@pytest.fixture
def expect(spark):
    def assert_job_output(job_name: str, data_dir: str, *expected_rows: tuple) -> None:
        assert Counter(
            map(tuple, JOBS[job_name](spark, data_dir).collect())
        ) == Counter(expected_rows)

    return assert_job_output


def day(offset: int) -> datetime:
    return NOON + timedelta(days=offset)


def test_non_repeatable_read_occurs_only_under_read_committed(delivered, expect):
    data_dir = delivered(
        usuario=[user(1)],
        txn_headers=[
            make_txn_header(1, ended=20, isolation_level="READ COMMITTED"),
            make_txn_header(2, ended=20, isolation_level="REPEATABLE READ"),
            make_txn_header(3, ended=6),
            make_txn_header(4, ended=6, outcome="ROLLBACK"),
        ],
        txn_statements=[
            make_txn_statement(1, 1, "read", 1),
            make_txn_statement(2, 2, "read", 1),
            make_txn_statement(3, 3, "set_name", 1, "Committed"),
            make_txn_statement(4, 4, "set_name", 1, "Undone"),
            make_txn_statement(5, 1, "read", 1),
            make_txn_statement(7, 1, "read", 1),
            make_txn_statement(8, 2, "read", 1),
            make_txn_statement(9, 2, "set_name", 1, "Own"),
            make_txn_statement(10, 2, "read", 1),
        ],
    )
    unchanged_reads = [
        (seq, tx_id, 1, "Nomi", None) for seq, tx_id in ((1, 1), (2, 2), (5, 1), (8, 2))
    ]
    changed_reads = [(7, 1, 1, "Committed", 3), (10, 2, 1, "Own", 9)]
    expect("reads_by_isolation_level", data_dir, *unchanged_reads, *changed_reads)
    expect("non_repeatable_reads", data_dir, (7, 1, 1, "Committed", 3, 5, "Nomi"))


def test_transactions_writing_in_opposite_order_contend_on_both_users(
    delivered, expect
):
    writes = [
        (1, 1, 1),
        (2, 2, 2),
        (3, 1, 2),
        (4, 2, 1),
        (5, 2, 1),
        (7, 3, 1),
        (8, 99, 1),
    ]
    data_dir = delivered(
        txn_headers=[
            make_txn_header(1, 7),
            make_txn_header(2, 6, outcome="ROLLBACK"),
            make_txn_header(3, 9),
        ],
        txn_statements=[
            make_txn_statement(seq, tx_id, "set_name", user_id)
            for seq, tx_id, user_id in writes
        ],
    )
    expect("write_contention_by_user", data_dir, (1, 3, 2, 1), (2, 2, 2, 1))


@pytest.mark.parametrize("flagged", [None, 1, 9])
def test_lists_all_accounts_when_any_credential_requires_reset(
    delivered, expect, flagged
):
    credentials = [
        credential(user_id, requiere_reset=user_id == flagged) for user_id in (1, 2, 9)
    ]
    data_dir = delivered(usuario=map(user, (1, 2, 3)), credencial_acceso=credentials)
    accounts = [
        (f"user{n}", f"user{n}@example.test", n == flagged, None) for n in (1, 2)
    ]
    expect("accounts_if_any_reset", data_dir, *(accounts if flagged else []))
    view_rows = [
        (n, "Nomi", "Apel", f"user{n}@example.test", n == flagged) for n in (1, 2)
    ]
    expect("reset_status_view", data_dir, *view_rows)


def test_audits_report_status_values_and_blank_names(delivered, expect):
    users = [
        user(1, estado="activo", nombre=""),
        user(2, estado="Activo", apellido=" "),
        user(3, estado="INACTÍVO"),
        user(4, estado="ACTIVO ", activo=False, nombre="", apellido=""),
    ]
    credentials = [
        credential(1, requiere_reset=True),
        credential(2),
        credential(4, estado=""),
    ]
    data_dir = delivered(usuario=users, credencial_acceso=[*credentials, credential(9)])
    expect(
        "domain_values",
        data_dir,
        *(("usuario.estado", value) for value in ("Activo", "INACTÍVO", "ACTIVO ")),
        *(("credencial_acceso.estado", value) for value in ("ACTIVO", "")),
        *(("usuario.activo", value) for value in ("true", "false")),
    )
    expect(
        "account_status_matrix",
        data_dir,
        (True, "ACTIVO", "ACTIVO", 2, 1),
        (True, "INACTIVO", "NONE", 1, 0),
        (False, "OTHER", "OTHER", 1, 0),
    )
    expect(
        "users_with_blank_names",
        data_dir,
        (1, "user1", True, False),
        (4, "user4", True, True),
    )
    expect("users_by_status", data_dir, tuple(users[2].values()))


def test_daily_status_count_is_flagged_only_above_273_logins(delivered, expect):
    midnight = datetime(2025, 5, 20, tzinfo=UTC)
    logins = [("inactivo", midnight)] * 274 + [
        ("ACTIVO", midnight + timedelta(hours=23))
    ] * 273
    logins += [("BLOQUEADO", midnight - timedelta(microseconds=1)), ("ACTIVO", None)]
    credentials = [
        credential(n, estado=status, ultima_sesion=ts)
        for n, (status, ts) in enumerate(logins)
    ]
    expect(
        "daily_session_status_counts",
        delivered(credencial_acceso=credentials),
        (date(2025, 5, 19), "ACTIVO", 0, False),
        (date(2025, 5, 19), "INACTIVO", 0, False),
        (date(2025, 5, 20), "ACTIVO", 273, False),
        (date(2025, 5, 20), "INACTIVO", 274, True),
    )


def test_error_reports_select_latest_by_id_and_aggregate_by_day(delivered, expect):
    columns = "id_log fecha_hora procedimiento nivel codigo_sql estado_sql mensaje_error intentos"
    entries = [
        (1, day(1), PROCEDURE, "WARN", 1213, "40001", "newest by time", 2),
        (2, day(0), PROCEDURE, "WARN", 1213, "40001", "", 2),
        (3, day(0), PROCEDURE, "warn", 1213, "40001", "", 4),
        (4, day(0), PROCEDURE, "WARN", None, "400010", "", None),
        (5, day(0), PROCEDURE.upper(), "ERROR", 1213, "40001", "", 3),
        (6, day(0), PROCEDURE, "ERROR", None, None, "", None),
        (7, day(0), f"{PROCEDURE} ", "NOTE", None, None, "padded", None),
    ]
    data_dir = delivered(
        log_errores=[dict(zip(columns.split(), entry)) for entry in entries]
    )
    expect("recent_errors", data_dir, *entries[1:6])
    expect(
        "error_log_daily_summary",
        data_dir,
        (date(2025, 10, 18), PROCEDURE.upper(), "WARN", 1, 1, 2),
        (date(2025, 10, 17), PROCEDURE.upper(), "WARN", 3, 2, 4),
        (date(2025, 10, 17), PROCEDURE.upper(), "ERROR", 2, 1, 3),
        (date(2025, 10, 17), f"{PROCEDURE} ", "NOTE", 1, 0, None),
    )


def test_pre_load_validation_reports_constraint_violations(delivered, expect):
    signups = [
        make_signup(1, wanted_id=7, username="USÉR7", nombre="𠮷" * 100),
        make_signup(2, wanted_id=8, email="", nombre="n" * 101),
        make_signup(3, wanted_id=8, email="", estado="PENDIENTE_DE_REVISION"),
        make_signup(4, wanted_id=0, email=None),
        make_signup(5, wanted_id=0, email=None, username="user7 "),
    ]
    requests = [
        new_credential(seq, user_id)
        for seq, user_id in enumerate((7, 9, 9, None), start=1)
    ]
    data_dir = delivered(
        usuario=[user(7)],
        credencial_acceso=[credential(7)],
        user_batch=signups * 2,
        credential_batch=requests * 2,
    )
    expect(
        "batch_field_violations",
        data_dir,
        ("user_batch", 2, "nombre", "length", 101),
        ("user_batch", 3, "estado", "length", 21),
        ("user_batch", 3, "estado", "status", 21),
        ("user_batch", 4, "email", "not_null", None),
        ("user_batch", 5, "email", "not_null", None),
        ("credential_batch", 4, "usuario_id", "not_null", None),
    )
    expect("primary_key_violations", data_dir, (1, 7, "stored", 1), (3, 8, "batch", 2))
    expect(
        "unique_key_violations",
        data_dir,
        ("uq_usuario_username", 1, 7, 1),
        ("uq_usuario_email", 3, None, 2),
        ("uq_credencial_usuario", 1, 107, 1),
        ("uq_credencial_usuario", 3, None, 2),
    )
    expect("foreign_key_violations", data_dir, (2, 9), (3, 9))


def test_change_feed_reports_reconstruct_single_user_history(delivered, expect):
    changes = [
        change(10, "credential_status", 1, "ACTIVO", changed_at=day(1)),
        change(20, "user_status", 1, "activo", changed_at=day(2)),
        change(25, "credential_status", 1, "ACTIVO", changed_at=day(2)),
        change(30, "user_status", 1, "ACTÍVO", changed_at=day(3)),
        change(40, "first_name", 1, "Before", changed_at=day(15)),
        change(50, "login", 99, changed_at=day(14)),
        change(60, "user_status", 1, "Inactivo", changed_at=day(16)),
        change(70, "user_status", 1, "BLOQUEADO", changed_at=day(17)),
        change(80, "credential_status", 1, "activo", changed_at=day(18)),
        change(90, "first_name", 1, "After", changed_at=day(19)),
    ]
    data_dir = delivered(
        usuario=[user(1, estado="INACTIVO")],
        credencial_acceso=[credential(1, estado="INACTIVO")],
        account_changes=changes * 2,
    )
    expect("users_as_of", data_dir, (1, "Before", "ACTÍVO", "After", "Inactivo"))
    expect(
        "refused_activations_in_order",
        data_dir,
        (10, 1, day(1), None),
        (80, 1, day(18), 60),
    )
    expect(
        "user_status_history",
        data_dir,
        (1, 0, "INACTIVO", None, NOON, day(2)),
        (1, 1, "activo", 20, day(2), day(16)),
        (1, 2, "Inactivo", 60, day(16), None),
    )
    expect(
        "user_change_images",
        data_dir,
        (20, 1, "Nomi", "Nomi", "INACTIVO", "activo", True),
        (30, 1, "Nomi", "Nomi", "activo", "ACTÍVO", False),
        (40, 1, "Nomi", "Before", "ACTÍVO", "ACTÍVO", False),
        (60, 1, "Before", "Before", "ACTÍVO", "Inactivo", True),
        (90, 1, "Before", "After", "Inactivo", "Inactivo", False),
    )
