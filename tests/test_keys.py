"""Tests for point lookups and single-account updates. All secrets are dummy test values."""

from datetime import UTC, datetime, timedelta

import pytest

from rollbook.changes.single import (
    ChangeResult,
    change_password,
    set_active,
    single_account_updates,
)
from rollbook.operators.accounts import join_accounts
from rollbook.plans.layouts import key_layout_rebuild
from rollbook.plans.metrics import measure_query
from rollbook.reports.accounts import users_by_id_list
from rollbook.reports.lookups import credentials_by_key, users_by_username_or_email
from rollbook.sources.store import Store
from rollbook.sources.tables import CREDENTIALS, USERS
from tests.support.tables import (
    NOON,
    assert_same_rows,
    collect_column_by_key,
    credential,
    count_rows_written,
    read_stored_table,
    user,
)

ACCOUNT_IDS = range(1, 3201)


@pytest.fixture
def laid_out(spark, delivered, store_dir) -> Store:
    users = [*map(user, ACCOUNT_IDS), user(0, username="Strauß")]
    data_dir = delivered(usuario=users, credencial_acceso=map(credential, ACCOUNT_IDS))
    report = key_layout_rebuild(spark, data_dir, store_dir)
    unsorted_counts = collect_column_by_key(report, "lookup_key", "unsorted")
    assert unsorted_counts == {"id_credencial": 0, "username": 1, "email": 0}
    return Store(spark, None, store_dir)


def test_lookups_skip_most_rows(spark, laid_out, store_dir):
    lookups = [
        (users_by_id_list, {"ids": [77]}),
        (credentials_by_key, {"credential_ids": [177], "user_ids": []}),
        (credentials_by_key, {"credential_ids": [], "user_ids": [77]}),
        (users_by_username_or_email, {"texts": ["USÉR77"]}),
        (users_by_username_or_email, {"texts": ["user77@EXAMPLE.test", "user77 "]}),
        (users_by_username_or_email, {"texts": ["strauss"]}),
    ]
    for job, kwargs in lookups:
        metrics = measure_query(job(spark, None, store_dir, **kwargs))
        assert (
            metrics.rows_returned == 1 and metrics.rows_read < len(ACCOUNT_IDS) / 4
        ), kwargs
    assert (
        users_by_username_or_email(spark, None, store_dir, texts=["STRAUß"]).count()
        == 1
    )


def test_account_join_avoids_shuffle(laid_out, set_conf, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    accounts = join_accounts(laid_out.read(USERS), laid_out.read(CREDENTIALS))
    accounts.explain()
    assert "Exchange" not in capsys.readouterr().out and accounts.count() == len(
        ACCOUNT_IDS
    )
    assert not [
        table for table in laid_out.spark.catalog.listTables() if not table.isTemporary
    ]


def test_update_writes_one_row_and_preserves_data_skipping(spark, laid_out, store_dir):
    initial_counts = [
        count_rows_written(store_dir, table.name) for table in (USERS, CREDENTIALS)
    ]
    assert change_password(laid_out, 77, "new", None, str(NOON)) == ChangeResult(
        "applied"
    )
    assert set_active(laid_out, 77, False) == ChangeResult("applied")
    assert [
        count_rows_written(store_dir, table.name) - 1 for table in (USERS, CREDENTIALS)
    ] == initial_counts

    updated = credential(77, hash_password="new", salt=None, ultimo_cambio=NOON)
    expected = [
        updated if user_id == 77 else credential(user_id) for user_id in ACCOUNT_IDS
    ]
    assert_same_rows(read_stored_table(spark, store_dir, CREDENTIALS), expected)
    matches = credentials_by_key(
        spark, None, store_dir, credential_ids=[177], user_ids=[77]
    )
    assert measure_query(matches).rows_read < len(ACCOUNT_IDS) / 4
    assert_same_rows(matches.drop("lookup_key"), [updated] * 2)
    assert (
        not users_by_username_or_email(spark, None, store_dir, texts=["user77"])
        .first()
        .activo
    )


def test_rejected_and_interrupted_updates_leave_store_unchanged(
    spark, delivered, store_dir, stop_at_commit
):
    credentials = [
        credential(1),
        credential(2),
        credential(2, id_credencial=7, estado="INACTIVO"),
    ]
    data_dir = delivered(
        usuario=[user(1), user(2, estado="inactivo")], credencial_acceso=credentials
    )
    store = Store(spark, data_dir, store_dir)
    assert change_password(store, 2, "new", "salt") == ChangeResult("refused", "45000")
    assert change_password(store, 1, None, "salt") == ChangeResult("refused", "23000")
    assert change_password(store, 3, "new", "salt") == ChangeResult("no_row")
    assert set_active(store, 3, True) == ChangeResult("no_row")
    stop_at_commit(1)
    with pytest.raises(OSError):
        change_password(store, 1, "new", "salt")
    assert_same_rows(Store(spark, data_dir, store_dir).read(CREDENTIALS), credentials)


def test_updates_have_read_after_write_consistency(spark, delivered):
    data_dir = delivered(
        usuario=[user(1, activo=False), user(2)],
        credencial_acceso=[credential(1, requiere_reset=True)],
    )
    injection_payload = "hash_falso'; DROP TABLE credencial_acceso; --"
    assert sorted(map(tuple, single_account_updates(spark, data_dir).collect())) == [
        (
            1,
            "applied",
            False,
            "nuevo_hash_cifrado_256",
            "nuevo_salt_32_chars",
            NOON,
            False,
            2,
            1,
        ),
        (2, "applied", False, injection_payload, "salt_malicioso", NOON, False, 2, 1),
        (3, "applied", True, injection_payload, "salt_malicioso", NOON, False, 2, 1),
    ]


def test_password_change_defaults_to_current_timestamp(spark, delivered):
    store = Store(spark, delivered(credencial_acceso=[credential(1)]))
    change_password(store, 1, "new", None)
    age = datetime.now(UTC) - store.read(CREDENTIALS).first().ultimo_cambio.replace(
        tzinfo=UTC
    )
    assert timedelta(0) <= age < timedelta(minutes=5)
