"""Tests for store setup and data loading."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook.operators.writes import ConstraintViolation
from rollbook.plans.access import CREDENTIALS_BY_LOGIN, status_layout_name
from rollbook.provisioning.bulk import (
    backfill_credentials,
    bulk_load_accounts,
    bulk_top_up_users,
)
from rollbook.provisioning.catalog import status_catalog_load
from rollbook.provisioning.exports import account_store_import
from rollbook.provisioning.setup import full_setup_run
from rollbook.reports.accounts import latest_password_changes, users_by_surname
from rollbook.reports.audits import consistency_report
from rollbook.reports.logins import session_status_counts, sessions_between
from rollbook.reports.views import PUBLIC_USERS
from rollbook.sources.deliveries import SchemaMismatch, delivery_path
from rollbook.sources.store import Store
from rollbook.sources.tables import CREDENTIALS, STATUS_CATALOG, USERS
from tests.support.tables import (
    collect_column_by_key,
    credential,
    get_quarantine_reasons,
    collect_rows,
    read_stored_table,
    user,
)

NAMES = [
    {
        "list_pos": n,
        "nombre": f"Nómbre{n}",
        "apellido": "Castro" if n == 10 else f"Apel{n}",
    }
    for n in range(1, 21)
]


def test_bulk_load_of_100k_accounts_produces_expected_data_and_reports(
    spark, delivered, store_dir
):
    accounts_df = bulk_load_accounts(
        spark, delivered(name_list=NAMES), store_dir, accounts=100_000
    )
    assert tuple(
        accounts_df.selectExpr(
            "count_if(NOT activo)",
            "count_if(estado = 'INACTIVO')",
            "count_if(credential_estado = 'INACTIVO')",
            "count_if(requiere_reset)",
        ).first()
    ) == (20_000, 14_285, 31_428, 5_000)
    first, last = (
        accounts_df.filter("id_usuario IN (1, 100000)").orderBy("id_usuario").collect()
    )
    assert (first.hash_password[:8], first.salt[:8]) == ("457E10F8", "73A035A1")
    assert first.email == "nómbre1.apel1.1@example.com"
    assert last.fecha_registro == datetime(2023, 10, 28, 12)
    assert last.ultima_sesion == datetime(2024, 10, 27, 3, 46, 40)

    def run_report(job):
        return job(spark, None, store_dir)

    latest_user_ids = [
        row.id_usuario for row in run_report(latest_password_changes).collect()
    ]
    assert latest_user_ids == list(range(180, 1_801, 180))
    assert run_report(sessions_between).count() == 20
    assert run_report(users_by_surname).count() == 5_000
    assert collect_rows(run_report(session_status_counts)) == [
        {"estado": "INACTIVO", "credentials": 274}
    ]
    audit = collect_column_by_key(
        run_report(consistency_report), "check_name", "check_value"
    )
    assert (audit["credentials"], audit["orphan_credentials"]) == (100_000, 0)


def test_bulk_load_inserts_only_missing_rows(
    spark, delivered, store_dir, stop_at_commit
):
    data_dir = delivered(name_list=NAMES)
    stop_at_commit(2)
    with pytest.raises(OSError):
        bulk_load_accounts(spark, data_dir, store_dir, accounts=100)
    assert [
        read_stored_table(spark, store_dir, table).count()
        for table in (USERS, CREDENTIALS)
    ] == [100, 0]
    for num_accounts in (100, 100, 150):
        assert (
            bulk_load_accounts(
                spark, data_dir, store_dir, accounts=num_accounts
            ).count()
            == num_accounts
        )


def test_bulk_load_rejects_store_with_unrelated_accounts(spark, delivered, store_dir):
    data_dir = delivered(usuario=[user(50)], name_list=NAMES)
    bulk_load_accounts(spark, data_dir, store_dir, accounts=2)
    account_store_import(spark, data_dir, store_dir)
    with pytest.raises(ConstraintViolation, match="other accounts"):
        bulk_load_accounts(spark, data_dir, store_dir, accounts=3)
    assert collect_rows(read_stored_table(spark, store_dir, USERS)) == [user(50)]


def test_top_up_skips_existing_usernames_and_quarantines_duplicate_emails(
    spark, delivered, store_dir
):
    users = [
        user(7, username="NOMBRE1.apel1.1"),
        user(9, email="nombre2.apel2.2@EXAMPLE.com"),
    ]
    data_dir = delivered(usuario=users, name_list=NAMES)
    inserted_df = bulk_top_up_users(spark, data_dir, store_dir, accounts=4)
    assert collect_column_by_key(inserted_df, "n", "id_usuario") == {3: 10, 4: 11}
    assert bulk_top_up_users(spark, data_dir, store_dir, accounts=4).isEmpty()
    assert read_stored_table(spark, store_dir, USERS).count() == 4
    assert get_quarantine_reasons(spark, store_dir, "bulk_top_up_users", "n") == {
        2: "email:unique"
    }


def test_backfill_leaves_every_user_with_one_credential(spark, delivered, store_dir):
    users = [user(1), user(2, estado="inactivo"), user(3), user(5)]
    data_dir = delivered(
        usuario=users, credencial_acceso=[credential(1, estado="Activo")]
    )
    assert backfill_credentials(spark, data_dir, store_dir).count() == 3
    assert backfill_credentials(spark, data_dir, store_dir).isEmpty()
    statuses = collect_column_by_key(
        read_stored_table(spark, store_dir, CREDENTIALS), "usuario_id", "estado"
    )
    assert statuses == {1: "Activo", 2: "INACTIVO", 3: "ACTIVO", 5: "INACTIVO"}


def test_status_catalog_load_is_idempotent(spark, delivered, store_dir):
    data_dir = delivered()
    for _ in range(2):
        status_catalog_load(spark, data_dir, store_dir)
    catalog_df = read_stored_table(spark, store_dir, STATUS_CATALOG)
    assert collect_column_by_key(catalog_df, "id_estado", "nombre_estado") == {
        1: "ACTIVO",
        2: "INACTIVO",
    }


def test_import_overwrites_store_and_quarantines_invalid_rows(
    spark, delivered, store_dir
):
    account_store_import(
        spark, delivered(usuario=[user(50), user(51, estado="")]), store_dir
    )
    users = [user(1), user(2, username="USÉR1", estado="BLOQUEADO"), user(3)]
    credentials = [credential(1), credential(2), credential(3, salt="s" * 65)]
    account_store_import(
        spark, delivered(usuario=users, credencial_acceso=credentials), store_dir
    )

    assert set(
        collect_column_by_key(
            read_stored_table(spark, store_dir, USERS), "id_usuario", "email"
        )
    ) == {1, 3}
    assert collect_rows(read_stored_table(spark, store_dir, CREDENTIALS)) == [
        credential(1)
    ]
    assert get_quarantine_reasons(spark, store_dir, "usuario", "id_usuario") == {
        2: "estado:status,username:unique"
    }
    assert get_quarantine_reasons(
        spark, store_dir, "credencial_acceso", "usuario_id"
    ) == {
        2: "usuario_id:foreign_key",
        3: "salt:length",
    }


def test_import_fails_on_missing_column(spark, tmp_path):
    pq.write_table(pa.table({"id_usuario": [1]}), delivery_path(str(tmp_path), USERS))
    with pytest.raises(SchemaMismatch, match="username"):
        account_store_import(spark, str(tmp_path))


def test_setup_resumes_from_failed_stage(spark, delivered, store_dir, stop_at_commit):
    data_dir = delivered(name_list=NAMES)
    stop_at_commit(5)
    with pytest.raises(OSError):
        full_setup_run(spark, data_dir, store_dir, accounts=40)
    outputs_df = full_setup_run(spark, data_dir, store_dir, accounts=40)
    counts = collect_column_by_key(outputs_df, "output_name", "row_count")
    assert (len(counts), counts["usuario"], counts["users_requiring_reset"]) == (
        13,
        41,
        2,
    )

    store = Store(spark, None, store_dir)
    assert (
        store.current.manifest["version"]
        == store.current.marks["full_setup_run"]["done"]
    )
    for table_name in (
        status_layout_name(USERS),
        CREDENTIALS_BY_LOGIN,
        "consistency_report",
    ):
        assert store.current.holds(table_name)
    assert (
        collect_column_by_key(store.read(CREDENTIALS), "usuario_id", "salt")[1]
        == "placeholder-salt"
    )
    assert get_quarantine_reasons(spark, store_dir, "setup_duplicate_user") == {
        2: "username:unique"
    }

    full_setup_run(spark, data_dir, store_dir, accounts=3)
    assert (
        read_stored_table(spark, store_dir, USERS).count()
        == spark.table(PUBLIC_USERS).count()
        == 4
    )
