"""Single-account updates. Each call is one commit and writes only the changed rows."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from rollbook.changes import rules
from rollbook.functions.times import DEFAULT_NOW, time_literal, resolve_now
from rollbook.operators.constraints import build_error_columns, is_accepted
from rollbook.operators.joins import union_all
from rollbook.operators.updates import update_by_key
from rollbook.operators.writes import quarantine
from rollbook.plans.layouts import lay_out_by_user
from rollbook.sources.literals import literal_rows
from rollbook.sources.store import Store
from rollbook.sources.tables import CREDENTIALS, USERS

_PASSWORD_COLUMNS = ("hash_password", "salt", "ultimo_cambio", "requiere_reset")
# Example defaults. The second hash shows that a SQL injection payload is stored as a literal.
_EXAMPLE_HASHES = (
    "nuevo_hash_cifrado_256",
    "hash_falso'; DROP TABLE credencial_acceso; --",
)
_EXAMPLE_SALTS = ("nuevo_salt_32_chars", "salt_malicioso")


class ChangeResult(NamedTuple):
    """The outcome of a change: `applied`, `no_row` or `refused`.

    A `refused` result includes its SQLSTATE, which is 45000 for a status rule violation.
    """

    outcome: str
    sqlstate: str | None = None


def change_password(
    store: Store,
    user_id: int,
    hash_password: str | None,
    salt: str | None,
    now: str | None = None,
) -> ChangeResult:
    """Store the hash and salt as given, set the change timestamp and clear the reset flag.

    If `now` is omitted, the current time is read once. A rejected request is quarantined and
    leaves the account unchanged.
    """
    request = literal_rows(
        store.spark,
        "seq bigint, kind string, id_usuario bigint, new_value string, new_salt string",
        [
            (
                store.current.manifest["version"] + 1,
                "password",
                user_id,
                hash_password,
                salt,
            )
        ],
    ).withColumn("changed_at", time_literal(resolve_now(now)))
    user, credentials = _read_account_rows(store, user_id)
    validated = rules.validate_changes(
        rules.join_credential_status(request, user, credentials), "password"
    )
    # If the user has several credentials, a rejection for any of them rejects the request.
    deciding_row = validated.orderBy(is_accepted()).limit(1)
    validation = (
        deciding_row.withColumns(build_error_columns())
        .select("reason", "estado_sql")
        .first()
    )
    if validation is None:
        return ChangeResult("no_row")
    with store.commit("change_password") as commit:
        if validation.reason:
            quarantine(commit, deciding_row)
        else:
            updates = rules.aggregate_by_credential(
                deciding_row, rules.latest_password_update()
            )
            commit.patch(CREDENTIALS, update_by_key(credentials, updates, "usuario_id"))
    return (
        ChangeResult("refused", validation.estado_sql)
        if validation.reason
        else ChangeResult("applied")
    )


def set_active(store: Store, user_id: int, activo: bool) -> ChangeResult:
    """Set a user's `activo` flag without changing the user or credential status."""
    user, _ = _read_account_rows(store, user_id)
    if user.isEmpty():
        return ChangeResult("no_row")
    with store.commit("set_active") as commit:
        commit.patch(USERS, user.withColumn("activo", lit(activo)))
    return ChangeResult("applied")


def single_account_updates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    user_id: int = 1,
    hashes: Sequence[str] = _EXAMPLE_HASHES,
    salts: Sequence[str] = _EXAMPLE_SALTS,
    activo: bool = True,
    now: str | None = DEFAULT_NOW,
) -> DataFrame:
    """Change one user's password for each hash and salt pair in order, then set the active flag.

    If the store lacks the tables, they are first created, laid out by user id. Returns each call's
    outcome with the account state and table row counts read back after that call.
    """
    store = Store(spark, data_dir, store_dir)
    passwords = zip(hashes, salts, strict=True)
    calls = [
        partial(change_password, store, user_id, *password, now)
        for password in passwords
    ]
    calls.append(partial(set_active, store, user_id, activo))
    if not (store.current.holds(USERS) and store.current.holds(CREDENTIALS)):
        with store.commit("user_id_layout_rebuild") as commit:
            lay_out_by_user(commit)
    return union_all(
        _read_call_result(store, user_id, call_no, call())
        for call_no, call in enumerate(calls, start=1)
    )


def _read_account_rows(store: Store, user_id: int) -> tuple[DataFrame, DataFrame]:
    return (
        store.read(USERS).filter(col("id_usuario") == user_id),
        store.read(CREDENTIALS).filter(col("usuario_id") == user_id),
    )


def _read_call_result(
    store: Store, user_id: int, call_no: int, result: ChangeResult
) -> DataFrame:
    """Return one result row from the store's current snapshot.

    Snapshot directories are immutable, so the row can safely be evaluated later.
    """
    user, credentials = _read_account_rows(store, user_id)
    parts = [
        user.select("activo"),
        credentials.select("id_credencial", *_PASSWORD_COLUMNS),
        store.read(USERS).selectExpr("count(*) AS users"),
        store.read(CREDENTIALS).selectExpr("count(*) AS credentials"),
    ]
    return union_all(parts).select(
        lit(call_no).alias("call_no"),
        lit(result.outcome).alias("outcome"),
        F.max("activo").alias("activo"),
        *(
            min_by(column, "id_credencial").alias(column)
            for column in _PASSWORD_COLUMNS
        ),
        *(
            F.max(count_column).alias(count_column)
            for count_column in ("users", "credentials")
        ),
    )
