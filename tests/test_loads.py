"""Tests for load job output, failure handling and idempotency."""

from datetime import UTC, datetime, timedelta

import pytest
from rollbook.loads.credentials import insert_credentials, upsert_credentials
from rollbook.loads.signups import (
    STAGED_SIGNUPS,
    import_signup_files,
    insert_signup_users,
)
from rollbook.operators.writes import ConstraintViolation
from rollbook.sources.store import Store
from rollbook.sources.tables import CREDENTIALS, USER_BATCH, USERS
from tests.support import one_by_one
from tests.support.tables import (
    assert_same_rows,
    collect_column_by_key,
    credential,
    new_credential,
    get_quarantine_reasons,
    collect_rows,
    make_signup,
    read_stored_table,
    user,
)

# Row 2 duplicates the email of row 1, and row 3 duplicates the username of row 2.
CHAINED_SIGNUPS = [
    make_signup(1, statement_id=1),
    make_signup(2, statement_id=2, email="NÉW1@example.test"),
    make_signup(3, statement_id=3, username="New2"),
    make_signup(4, statement_id=3, nombre=None, estado="BLOQUEADO"),
    make_signup(5, statement_id=4, username="USER7"),
    make_signup(1, statement_id=1),
]
INVALID_SIGNUP_REASON = "nombre:not_null,estado:status"


@pytest.mark.parametrize("job", [insert_credentials])
def test_strict_load_is_atomic(spark, delivered, store_dir, job):
    valid_feeds = {
        "user_batch": [make_signup(1)],
        "credential_batch": [new_credential(1, 1)],
    }
    feeds_with_duplicates = {
        feed: [row, row | {"seq": 2}] for feed, [row] in valid_feeds.items()
    }
    with pytest.raises(ConstraintViolation, match="seq 2"):
        job(
            spark,
            delivered(usuario=[user(1)], **feeds_with_duplicates),
            store_dir,
            strict=True,
        )
    assert Store(spark, None, store_dir).current.manifest["tables"] == {}
    outcomes = job(
        spark, delivered(usuario=[user(1)], **valid_feeds), store_dir, strict=True
    )
    assert collect_column_by_key(outcomes, "seq", "outcome") == {1: "inserted"}


@pytest.fixture
def credential_data(delivered):
    return delivered(
        usuario=[user(1), user(2, estado="inactivo")],
        credencial_acceso=[credential(1, requiere_reset=True)],
        credential_batch=[
            new_credential(1, 1),
            new_credential(2, 2),
            new_credential(3, 2),
            new_credential(4, 999),
            new_credential(5, None),
        ],
    )


CORRECTED_CREDENTIAL = credential(
    2, estado="INACTIVO", hash_password="sent2", salt=None
)
MISSING_USER_REASONS = {4: "usuario_id:foreign_key", 5: "usuario_id:not_null"}


def test_insert_corrects_credentials_and_applies_defaults(
    spark, credential_data, store_dir
):
    for _ in range(2):
        insert_credentials(spark, credential_data, store_dir)
    expected = [credential(1, requiere_reset=True), CORRECTED_CREDENTIAL]
    assert_same_rows(read_stored_table(spark, store_dir, CREDENTIALS), expected)
    duplicate_reasons = dict.fromkeys([1, 3], "usuario_id:unique")
    assert (
        get_quarantine_reasons(spark, store_dir, "insert_credentials")
        == duplicate_reasons | MISSING_USER_REASONS
    )


def test_upsert_corrects_inserts_but_rejects_updates_for_inactive_users(
    spark, credential_data, store_dir
):
    upsert_credentials(spark, credential_data, store_dir)
    updated = credential(1, requiere_reset=True, hash_password="sent1", salt=None)
    assert_same_rows(
        read_stored_table(spark, store_dir, CREDENTIALS),
        [updated, CORRECTED_CREDENTIAL],
    )
    expected_reasons = {3: "estado:inactive_user"} | MISSING_USER_REASONS
    assert (
        get_quarantine_reasons(spark, store_dir, "upsert_credentials")
        == expected_reasons
    )


def test_signup_line_must_be_single_json_object_matching_schema(
    spark, delivered, store_dir
):
    # Synthetic payloads, most of them deliberately invalid.
    required_fields = '"username":"u","nombre":"n","apellido":"a","email":"e"'
    extra_fields = [
        '"estado":null',
        '"estado":"inactívo"',
        '"ESTADO":"x"',
        '"activo":"true"',
        '"activo":1,"activo":false',
        '"activo":false,"activo":1',
        '"username":7',
        '"username":{"a":1,"a":2},"username":"last"',
        '"username":{"a":1,"a":2}',
        '"username":"\\u00f1\\ud83c\\udf3b\\n"',
        '"user\\u006eame":null',
        '"other":{"estado":null,"x":1,"x":2}',
        '"other":NaN',
        '"other":01',
        '"other":"raw\ttab"',
        '"other":"\\q"',
        '"corrupt":"x","seal":1,"values":2',
        "'other':1",
        "",
    ]
    timestamps = [
        "2024-02-29 23:59:59",
        "2025-02-29 10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01",
    ]
    timestamps += [
        "2025-01-01 10:00:60",
        "2025-01-01T10:00:00",
        "2025-1-1 10:00:00",
        "",
    ]
    timestamps += [
        "2025-01-01 10:00:00\\n",
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
    ]
    extra_fields += [f'"fecha_registro":"{timestamp}"' for timestamp in timestamps]
    valid_json = f"{{{required_fields}}}"
    payloads = [f"{{{required_fields},{extra}}}" for extra in extra_fields]
    payloads += [
        valid_json,
        f" {valid_json}\r\n",
        f"{valid_json} x",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
    ]
    payloads += [
        valid_json + "]}",
        valid_json + '],"other":[1',
        valid_json + ",",
        valid_json[:-1],
        valid_json + "//",
    ]
    payloads += [
        "",
        " ",
        "null",
        "{}",
        "[]",
        '"text"',
        "7",
        '1],"values":[' + valid_json,
    ]
    lines = [
        dict(line_id=n, file_name="f", payload=text) for n, text in enumerate(payloads)
    ]

    expected = one_by_one.import_signup_files({"signup_lines": lines})
    assert_same_rows(
        import_signup_files(spark, delivered(signup_lines=lines), store_dir), expected
    )
    valid_ids = {row["line_id"] for row in expected if row["outcome"] == "ready"}
    assert (
        set(
            collect_column_by_key(
                read_stored_table(spark, store_dir, STAGED_SIGNUPS), "line_id", "email"
            )
        )
        == valid_ids
    )
    quarantine_reasons = get_quarantine_reasons(
        spark, store_dir, "import_signup_files", "line_id"
    )
    assert set(quarantine_reasons) == set(range(len(lines))) - valid_ids


def test_every_signup_line_is_stored_or_quarantined(spark, delivered, store_dir):
    # Synthetic payloads, two of them deliberately invalid.
    valid_json = '{"username":"u","nombre":"n","apellido":"a","email":"e"}'
    payloads = [
        valid_json,
        valid_json,
        valid_json[:-1],
        valid_json.replace('"e"', "null"),
    ]
    lines = [
        dict(line_id=n, file_name="f", payload=text) for n, text in enumerate(payloads)
    ]
    insert_signup_users(spark, delivered(signup_lines=lines), store_dir, now=None)
    assert get_quarantine_reasons(spark, store_dir, "insert_signup_users") == {
        1: "email:unique,username:unique",
        2: "payload:malformed",
        3: "email:not_null",
    }
    (inserted_user,) = collect_rows(read_stored_table(spark, store_dir, USERS))
    age = datetime.now(UTC) - inserted_user["fecha_registro"].replace(tzinfo=UTC)
    assert timedelta(0) <= age < timedelta(minutes=5)
