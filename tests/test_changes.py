"""Tests for the change jobs' output, failure recovery and idempotency."""

import pytest

from rollbook.changes.activation import set_active_with_retry
from rollbook.changes.credentials import (
    guard_credential_updates,
    rotate_passwords,
    status_invariant_repair,
)
from rollbook.changes.error_log import activation_deadlock_log, refused_change_log
from rollbook.changes.groups import atomic_change_groups
from rollbook.changes.keys import rekey_users_cascade, replay_key_changes
from rollbook.changes.replay import replay_account_changes
from rollbook.changes.users import rename_users, set_user_status, update_emails_in_order
from rollbook.operators.writes import quarantine_table_name
from rollbook.sources.store import Store
from rollbook.sources.tables import CREDENTIALS, ERROR_LOG, USERS
from rollbook.transactions.commits import apply_committed_transactions
from tests.support.one_by_one import (
    ReferenceAccountStore,
    deduplicate_and_sort,
    refused_change_codes,
)
from tests.support.tables import (
    NOON,
    assert_same_rows,
    make_activation_call,
    change,
    credential,
    make_key_change,
    load_all,
    get_quarantine_reasons,
    collect_rows,
    make_signup,
    read_stored_table,
    user,
)


@pytest.fixture
def assert_tables(spark, store_dir):
    def assert_tables_match(
        data_dir: str, expected_users, expected_credentials
    ) -> None:
        store = Store(spark, data_dir, store_dir)
        assert_same_rows(store.read(USERS), list(expected_users))
        assert_same_rows(store.read(CREDENTIALS), list(expected_credentials))

    return assert_tables_match


def collect_error_codes(spark, store_dir: str, job_name: str) -> list[tuple]:
    quarantine_df = read_stored_table(spark, store_dir, quarantine_table_name(job_name))
    return sorted(
        map(tuple, quarantine_df.select("codigo_sql", "estado_sql").collect())
    )


@pytest.mark.parametrize(
    ("job", "feed", "takes"),
    [
        (replay_account_changes, "account_changes", lambda kind: kind != "email"),
        (rename_users, "account_changes", lambda kind: kind == "first_name"),
        (set_user_status, "account_changes", lambda kind: kind == "user_status"),
        (update_emails_in_order, "account_changes", lambda kind: kind == "email"),
        (replay_key_changes, "key_changes", lambda kind: True),
    ],
)
def test_written_tables_match_sequential_reference(
    spark, odd_data, store_dir, stop_at_commit, assert_tables, job, feed, takes
):
    tables = load_all(odd_data)
    stop_at_commit(1)
    with pytest.raises(OSError):
        job(spark, odd_data, store_dir)
    assert_tables(odd_data, tables["usuario"], tables["credencial_acceso"])

    assert_same_rows(job(spark, odd_data, store_dir), job(spark, odd_data, store_dir))
    accounts = ReferenceAccountStore(tables)
    apply_change = accounts.change_key if feed == "key_changes" else accounts.change
    rows = [row for row in deduplicate_and_sort(tables[feed]) if takes(row["kind"])]
    rejected_seqs = {row["seq"] for row in rows if apply_change(row) == "refused"}
    assert_tables(odd_data, accounts.users.values(), accounts.credentials.values())
    assert set(get_quarantine_reasons(spark, store_dir, job.__name__)) == rejected_seqs


def test_password_hashes_are_stored_verbatim(
    spark, delivered, store_dir, assert_tables
):
    # Synthetic SQL injection attempt.
    injection_payload = "x'; DROP TABLE credencial_acceso; --"
    users = [user(1), user(2, estado="INACTIVO")]
    data_dir = delivered(
        usuario=users,
        credencial_acceso=[credential(1, requiere_reset=True), credential(2)],
        account_changes=[
            change(1, "password", 1, injection_payload),
            change(2, "password", 1, None),
            change(3, "password", 2, "blocked"),
            change(4, "password", 999, None),
        ],
    )
    rotate_passwords(spark, data_dir, store_dir)
    rotated = credential(
        1, hash_password=injection_payload, salt=None, ultimo_cambio=NOON
    )
    assert_tables(data_dir, users, [rotated, credential(2)])
    assert get_quarantine_reasons(spark, store_dir, "rotate_passwords") == {
        2: "hash_password:not_null",
        3: "estado:inactive_user",
    }


def test_rejects_credential_activation_for_inactive_user(
    spark, delivered, store_dir, assert_tables
):
    users = [user(1, estado="INACTIVO")]
    statuses = ["inactivo", "ACTIVO", "BLOQUEADO"]
    changes = [
        change(seq, "credential_status", 1, status)
        for seq, status in enumerate(statuses)
    ]
    data_dir = delivered(
        usuario=users, credencial_acceso=[credential(1)], account_changes=changes
    )
    guard_credential_updates(spark, data_dir, store_dir)
    assert_tables(data_dir, users, [credential(1, estado="inactivo")])
    codes = collect_error_codes(spark, store_dir, "guard_credential_updates")
    assert codes == [(1644, "45000"), (3819, "HY000")]


def test_activation_is_limited_to_three_attempts(
    spark, delivered, store_dir, assert_tables
):
    calls = [
        make_activation_call(1, 1, ["40001", "40001", "00000"]),
        make_activation_call(2, 2, ["40001"] * 3 + ["00000"]),
    ]
    data_dir = delivered(
        usuario=[user(1), user(2)],
        credencial_acceso=[credential(1)],
        activation_calls=calls,
    )
    set_active_with_retry(spark, data_dir, store_dir)
    assert_tables(data_dir, [user(1, activo=False), user(2)], [credential(1)])
    assert collect_error_codes(spark, store_dir, "set_active_with_retry") == [
        (50005, "45000")
    ]


def test_rejected_change_rolls_back_entire_group(
    spark, delivered, store_dir, assert_tables
):
    data_dir = delivered(
        usuario=[user(1), user(2, estado="INACTIVO")],
        credencial_acceso=[credential(1), credential(2, estado="INACTIVO")],
        account_changes=[
            change(1, "first_name", 1, "Kept", group_id=1),
            change(2, "credential_status", 1, "INACTIVO", group_id=1),
            change(3, "first_name", 999, None, group_id=1),
            change(4, "first_name", 1, "Lost", group_id=2),
            change(5, "credential_status", 2, "ACTIVO", group_id=2),
        ],
    )
    atomic_change_groups(spark, data_dir, store_dir)
    credentials = [credential(1, estado="INACTIVO"), credential(2, estado="INACTIVO")]
    assert_tables(
        data_dir, [user(1, nombre="Kept"), user(2, estado="INACTIVO")], credentials
    )
    assert get_quarantine_reasons(spark, store_dir, "atomic_change_groups") == {
        4: "group:rolled_back",
        5: "estado:inactive_user",
    }


def test_status_repair_is_idempotent(spark, delivered, store_dir, assert_tables):
    users = [user(1, estado="Inactivo"), user(2, activo=False)]
    data_dir = delivered(usuario=users, credencial_acceso=map(credential, (1, 2, 3)))
    assert status_invariant_repair(spark, data_dir, store_dir).count() == 1
    assert status_invariant_repair(spark, data_dir, store_dir).isEmpty()
    assert_tables(
        data_dir,
        users,
        [credential(1, estado="INACTIVO"), credential(2), credential(3)],
    )


def test_user_id_change_cascades_to_credential(
    spark, delivered, store_dir, assert_tables
):
    requests = [(1, 5), (1, 7), (2, 7), (2, 8), (5, 6)]
    data_dir = delivered(
        usuario=[user(1), user(2)],
        credencial_acceso=[credential(1), credential(5)],
        key_changes=[
            make_key_change(seq, "rekey", *ids) for seq, ids in enumerate(requests)
        ],
    )
    rekey_users_cascade(spark, data_dir, store_dir)
    users = [user(1) | {"id_usuario": 7}, user(2)]
    assert_tables(data_dir, users, [credential(1) | {"usuario_id": 7}, credential(5)])
    assert get_quarantine_reasons(spark, store_dir, "rekey_users_cascade") == {
        0: "new_id:unique",
        2: "seq:not_first",
        3: "seq:not_first",
        4: "id_usuario:unknown",
    }


def test_applies_only_valid_writes_from_committed_transactions(
    spark, delivered, store_dir, assert_tables
):
    headers = [
        dict(tx_id=tx_id, began_at=NOON, ended_at=NOON, outcome=outcome)
        for tx_id, outcome in ((1, "COMMIT"), (2, "ROLLBACK"))
    ]
    statements = [
        dict(
            seq=seq,
            tx_id=tx_id,
            issued_at=NOON,
            kind="set_name",
            id_usuario=1,
            nombre=nombre,
        )
        for seq, (tx_id, nombre) in enumerate(
            [(1, "Kept"), (1, None), (2, "Lost"), (3, "Stray")]
        )
    ]
    data_dir = delivered(
        usuario=[user(1)], txn_headers=headers, txn_statements=statements * 2
    )
    apply_committed_transactions(spark, data_dir, store_dir)
    assert_tables(data_dir, [user(1, nombre="Kept")], [])
    assert get_quarantine_reasons(spark, store_dir, "apply_committed_transactions") == {
        1: "nombre:not_null",
        3: "tx_id:foreign_key",
    }


def test_logs_first_error_per_rejected_change_without_secrets(spark, any_data):
    tables = load_all(any_data)
    log_df = refused_change_log(spark, any_data)
    assert_same_rows(
        log_df.select("seq", "codigo_sql", "estado_sql"), refused_change_codes(tables)
    )

    changes_by_seq = {row["seq"]: row for row in tables["account_changes"]}
    first_id = max(row["id_log"] for row in tables["log_errores"]) + 1
    for id_log, entry in enumerate(
        deduplicate_and_sort(collect_rows(log_df)), start=first_id
    ):
        source_row = changes_by_seq[entry["seq"]]
        assert (entry["id_log"], entry["nivel"], entry["intentos"]) == (
            id_log,
            "ERROR",
            1,
        )
        assert (entry["fecha_hora"], entry["procedimiento"]) == (
            source_row["changed_at"],
            source_row["kind"],
        )
        secrets = (
            [source_row["new_value"], source_row["new_salt"]]
            if source_row["kind"] == "password"
            else []
        )
        assert entry["mensaje_error"]
        assert not any(
            secret and secret in entry["mensaje_error"] for secret in secrets
        )


@pytest.mark.parametrize("job", [activation_deadlock_log, refused_change_log])
def test_rerun_does_not_duplicate_log_entries(spark, odd_data, store_dir, job):
    job(spark, odd_data, store_dir)
    new_entries = collect_rows(
        job(spark, odd_data, store_dir).select(*ERROR_LOG.columns)
    )
    assert new_entries
    assert_same_rows(
        read_stored_table(spark, store_dir, ERROR_LOG),
        load_all(odd_data)["log_errores"] + new_entries,
    )
