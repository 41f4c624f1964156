"""Bulk loads of generated accounts. Each is idempotent and inserts only missing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.times import DEFAULT_NOW, resolve_now, to_wall_clock
from rollbook.operators.accounts import join_accounts
from rollbook.operators.constraints import is_accepted
from rollbook.operators.text_keys import with_text_keys
from rollbook.operators.writes import (
    ConstraintViolation,
    assign_ids,
    quarantine_table_name,
    get_rejected_rows,
)
from rollbook.provisioning.generator import generate_credentials, generate_users
from rollbook.sources.deliveries import read_delivery
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Draft, Snapshot, Store
from rollbook.sources.tables import CREDENTIALS, NAME_LIST, USERS

_ACCOUNT_TABLES = (USERS, CREDENTIALS)
_LOAD_MARKER = "bulk_loaded_folders"


def resolve_account_count(
    spark: SparkSession, data_dir: str, accounts: int | None
) -> int:
    """Return the number of accounts to generate, defaulting to the source user count."""
    return (
        read_delivery(spark, data_dir, USERS).count() if accounts is None else accounts
    )


def load_generated_users(commit: Draft, names: DataFrame, count: int, now: str) -> None:
    """Generate users with ids 1 to `count` and append those that don't exist yet."""
    users = generate_users(names, count, now).withColumnRenamed("n", "id_usuario")
    commit.append(USERS, users.join(commit.read(USERS), "id_usuario", "left_anti"))


def load_generated_credentials(commit: Draft, now: str) -> None:
    """Append missing credentials for generated users, reusing the user id as the credential id."""
    unmatched_users = join_accounts(
        commit.read(USERS), commit.read(CREDENTIALS), "left_anti"
    )
    credentials = generate_credentials(unmatched_users, now)
    commit.append(
        CREDENTIALS, credentials.withColumn("id_credencial", col("usuario_id"))
    )


def bulk_load_accounts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    accounts: int | None = None,
    now: str | None = DEFAULT_NOW,
) -> DataFrame:
    """Load generated users, then their credentials, into an empty store and return the accounts.

    A partial load from a previous run is resumed. Raises `ConstraintViolation` if the store
    contains accounts written by any other job, since their keys could collide.
    """
    store = Store(spark, None, store_dir)
    now = resolve_now(now)
    marker_matches = store.current.marks.get(_LOAD_MARKER) == _account_folders(
        store.current
    )
    if not marker_matches and any(
        store.current.holds(table) and not store.read(table).isEmpty()
        for table in _ACCOUNT_TABLES
    ):
        raise ConstraintViolation(
            "the store holds other accounts; use bulk_top_up_users"
        )
    names = read_delivery(spark, data_dir, NAME_LIST)
    with store.commit("bulk_load_accounts") as commit:
        load_generated_users(
            commit, names, resolve_account_count(spark, data_dir, accounts), now
        )
        commit.marks[_LOAD_MARKER] = _account_folders(commit)
    with store.commit("bulk_load_accounts") as commit:
        load_generated_credentials(commit, now)
        commit.marks[_LOAD_MARKER] = _account_folders(commit)
    return join_accounts(store.read(USERS), store.read(CREDENTIALS)).select(
        *USERS.columns,
        "id_credencial",
        "credential_estado",
        to_wall_clock("ultima_sesion").alias("ultima_sesion"),
        "hash_password",
        "salt",
        "ultimo_cambio",
        "requiere_reset",
    )


def _account_folders(state: Snapshot | Draft) -> list[str]:
    """Return the latest data folder of each account table. Any write to one changes the result."""
    entries = (
        state.manifest["tables"][table.name]
        for table in _ACCOUNT_TABLES
        if state.holds(table)
    )
    return [entry["layers"][-1]["rows"] for entry in entries]


def bulk_top_up_users(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    accounts: int | None = None,
    now: str | None = DEFAULT_NOW,
) -> DataFrame:
    """Append generated users with new usernames to a populated user table and return them.

    A generated user whose email is already in use is quarantined.
    """
    names = read_delivery(spark, data_dir, NAME_LIST)
    now = resolve_now(now)
    with Store(spark, data_dir, store_dir).commit("bulk_top_up_users") as commit:
        candidates = generate_users(
            names, resolve_account_count(spark, data_dir, accounts), now
        )
        candidates, users = with_text_keys(USERS.unique, candidates, commit.read(USERS))
        existing_emails = users.selectExpr(
            "email_key", "'email:unique' AS reason"
        ).distinct()
        validated_df = materialize(
            candidates.join(users, "username_key", "left_anti")
            .join(existing_emails, "email_key", "left")
            .drop("username_key", "email_key")
        )
        new_users = assign_ids(commit, USERS, validated_df.filter(is_accepted()), ["n"])
        commit.append(USERS, new_users)
        commit.replace(
            quarantine_table_name(commit.job), get_rejected_rows(validated_df)
        )
    return new_users.select("n", *USERS.columns)


def backfill_credentials(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: str | None = DEFAULT_NOW,
) -> DataFrame:
    """Insert a generated credential for each user without one and return the new credentials."""
    with Store(spark, data_dir, store_dir).commit("backfill_credentials") as commit:
        unmatched_users = join_accounts(
            commit.read(USERS), commit.read(CREDENTIALS), "left_anti"
        )
        unmatched_users = materialize(unmatched_users.select("id_usuario", "estado"))
        credentials = generate_credentials(unmatched_users, resolve_now(now))
        new_credentials = assign_ids(commit, CREDENTIALS, credentials, ["usuario_id"])
        commit.append(CREDENTIALS, new_credentials)
    return CREDENTIALS.conform(new_credentials).withColumn(
        "ultima_sesion", to_wall_clock("ultima_sesion")
    )
