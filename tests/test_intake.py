"""Tests for exactly-once processing when input files are modified, redelivered or late."""

import os
from pathlib import Path

import pytest

from rollbook.changes.error_log import activation_deadlock_log, refused_change_log
from rollbook.changes.keys import replay_key_changes
from rollbook.changes.users import rename_users
from rollbook.operators.intake import late_updates_table_name
from rollbook.sources.tables import (
    ACCOUNT_CHANGES,
    ACTIVATION_CALLS,
    CREDENTIALS,
    ERROR_LOG,
    KEY_CHANGES,
    TXN_HEADERS,
    USER_BATCH,
    USERS,
)
from rollbook.transactions.commits import apply_committed_transactions
from tests.support.tables import (
    make_activation_call,
    change,
    collect_column_by_key,
    credential,
    write_delivery,
    make_txn_header,
    make_key_change,
    get_quarantine_reasons,
    make_signup,
    make_txn_statement,
    read_stored_table,
    user,
)


def touch(*files: Path) -> None:
    for file in files:
        os.utime(file, (0, file.stat().st_mtime + 5))


@pytest.mark.parametrize(
    ("job", "feed", "failure"),
    [
        (
            activation_deadlock_log,
            ACTIVATION_CALLS,
            lambda key: make_activation_call(key, 1, ["40001", "00000"]),
        ),
        (
            refused_change_log,
            ACCOUNT_CHANGES,
            lambda key: change(key, "password", 1, None),
        ),
    ],
)
def test_reprocessing_does_not_duplicate_log_entries(
    spark, delivered, store_dir, job, feed, failure
):
    data_dir = delivered(credencial_acceso=[credential(1)], **{feed.name: [failure(5)]})
    assert job(spark, data_dir, store_dir).count() == 1
    touch(*Path(data_dir).rglob("part-*"))
    assert job(spark, data_dir, store_dir).isEmpty()
    write_delivery(data_dir, feed, [failure(5), failure(3)])
    assert [row[:2] for row in job(spark, data_dir, store_dir).collect()] == [(3, 2)]
    assert read_stored_table(spark, store_dir, ERROR_LOG).count() == 2


def test_reprocessing_does_not_revert_id_swap(spark, delivered, store_dir):
    swap_changes = [
        make_key_change(seq, "rekey", *ids)
        for seq, ids in enumerate([(1, 9), (2, 1), (9, 2)])
    ]
    data_dir = delivered(
        usuario=map(user, range(1, 5)),
        credencial_acceso=map(credential, range(1, 5)),
        key_changes=swap_changes,
    )
    replay_key_changes(spark, data_dir, store_dir)
    touch(*Path(data_dir).rglob("part-*"))
    write_delivery(
        data_dir,
        KEY_CHANGES,
        [make_key_change(7, "delete", 3), make_key_change(8, "rekey", 4, 3)],
    )
    replay_key_changes(spark, data_dir, store_dir)
    users, credentials = (
        read_stored_table(spark, store_dir, table) for table in (USERS, CREDENTIALS)
    )
    assert collect_column_by_key(users, "id_usuario", "username") == {
        1: "user2",
        2: "user1",
        3: "user4",
    }
    assert collect_column_by_key(credentials, "usuario_id", "id_credencial") == {
        1: 102,
        2: 101,
        3: 104,
    }


def test_file_overwritten_with_same_size_is_reprocessed(spark, delivered, store_dir):
    data_dir = delivered(
        usuario=[user(1), user(2)], account_changes=[change(1, "first_name", 1, None)]
    )
    second_file = Path(data_dir, "account_changes.parquet", "part-0001.parquet")
    file_sizes = set()
    for name in ("Wrong", "Right"):
        source_dir = delivered(account_changes=[change(2, "first_name", 2, name)])
        file_sizes.add(
            second_file.write_bytes(
                next(Path(source_dir, second_file.parent.name).iterdir()).read_bytes()
            )
        )
        returned_names = collect_column_by_key(
            rename_users(spark, data_dir, store_dir), "id_usuario", "nombre"
        )
        stored_names = collect_column_by_key(
            read_stored_table(spark, store_dir, USERS), "id_usuario", "nombre"
        )
        assert returned_names == stored_names == {1: "Nomi", 2: name}
    assert len(file_sizes) == 1
    assert get_quarantine_reasons(spark, store_dir, "rename_users") == {
        1: "nombre:not_null"
    }


def test_late_update_is_superseded_only_by_accepted_newer_update(
    spark, delivered, store_dir
):
    first_batch = [
        change(20, "first_name", 1, "Newer"),
        change(21, "first_name", 2, None),
    ]
    data_dir = delivered(usuario=[user(1), user(2)], account_changes=first_batch)
    rename_users(spark, data_dir, store_dir)
    write_delivery(
        data_dir, ACCOUNT_CHANGES, [change(n, "first_name", n, "Older") for n in (1, 2)]
    )
    rename_users(spark, data_dir, store_dir)
    names = collect_column_by_key(
        read_stored_table(spark, store_dir, USERS), "id_usuario", "nombre"
    )
    assert names == {1: "Newer", 2: "Older"}
    superseded = read_stored_table(
        spark, store_dir, late_updates_table_name("rename_users")
    )
    assert collect_column_by_key(superseded, "seq", "new_value") == {1: "Older"}


def test_statement_is_applied_when_header_arrives(spark, delivered, store_dir):
    data_dir = delivered(
        usuario=[user(1)],
        txn_statements=[make_txn_statement(1, 5, "set_name", 1, "Late")],
    )
    assert (
        apply_committed_transactions(spark, data_dir, store_dir).first().nombre
        == "Nomi"
    )
    write_delivery(data_dir, TXN_HEADERS, [make_txn_header(5, ended=9)])
    apply_committed_transactions(spark, data_dir, store_dir)
    assert read_stored_table(spark, store_dir, USERS).first().nombre == "Late"
