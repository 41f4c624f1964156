"""Streaming jobs for account changes. Each micro-batch upserts only the rows it changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    when,
)

from rollbook.changes import rules
from rollbook.functions.status import INACTIVE, is_active, is_inactive
from rollbook.functions.times import to_instant, to_wall_clock
from rollbook.operators.constraints import is_accepted
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.updates import update_by_key
from rollbook.operators.writes import quarantine
from rollbook.sources.deliveries import stream_delivery
from rollbook.sources.scratch import materialize, materialize_to_parquet
from rollbook.sources.spec import Table
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import ACCOUNT_CHANGES, CREDENTIALS, USERS
from rollbook.streaming.follow import deduplicate_across_batches, commit_micro_batches

_STATUS_STATE = Table.internal(
    "status_trails",
    id_usuario="bigint",
    estado="string",
    last_seq="bigint",
    began_inactive="boolean",
    first_active_seq="bigint",
    last_inactive_seq="bigint",
)
_PASSWORD_VERSIONS = Table.internal(
    "password_versions", usuario_id="bigint", last_seq="bigint"
)
_LOGIN_COUNTS = Table.internal("login_counts", usuario_id="bigint", logins="bigint")


def stream_status_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply user status changes and deactivate the credentials of users who became inactive.

    Returns the status, last `seq` and credential status of each user with an accepted change.
    """
    store = Store(spark, data_dir, store_dir)
    changes = stream_delivery(spark, data_dir, ACCOUNT_CHANGES, files_per_batch)
    commit_micro_batches(
        store,
        "stream_status_sync",
        changes.filter("kind = 'user_status'"),
        _sync_statuses,
    )
    credentials = store.read(CREDENTIALS).selectExpr(
        "usuario_id AS id_usuario", "estado AS credential_estado"
    )
    changed_users = store.read(_STATUS_STATE).select("id_usuario", "estado", "last_seq")
    return changed_users.join(credentials, "id_usuario", "left")


def _sync_statuses(draft: Draft, batch: DataFrame) -> None:
    """Merge the batch into each user's aggregated state, so no change history has to be stored.

    Regardless of arrival order, a user was deactivated if and only if some change sets INACTIVO,
    and the user either didn't start inactive or was set to ACTIVO before the last such change.
    """
    changes = deduplicate_across_batches(draft, batch, "seq")
    users, credentials, stored_state = _read_batch_user_rows(
        draft, changes, _STATUS_STATE
    )
    validated = materialize(
        rules.validate_changes(rules.join_user_status(changes, users), "user_status")
    )
    batch_state = rules.aggregate_by_user(
        validated.filter(is_accepted()),
        max_by("new_value", "seq").alias("estado"),
        F.max("seq").alias("last_seq"),
        bool_and(is_inactive("user_estado")).alias("inactive_until_now"),
        F.min(when(is_active("new_value"), col("seq"))).alias("first_active_seq"),
        F.max(when(is_inactive("new_value"), col("seq"))).alias("last_inactive_seq"),
    )
    merged_state = materialize(
        rules.aggregate_by_user(
            union_all(
                [batch_state, stored_state.join(batch_state, "id_usuario", "left_semi")]
            ),
            max_by("estado", "last_seq").alias("estado"),
            F.max("last_seq").alias("last_seq"),
            expr(
                "coalesce(max(began_inactive), max(inactive_until_now)) AS began_inactive"
            ),
            F.min("first_active_seq").alias("first_active_seq"),
            F.max("last_inactive_seq").alias("last_inactive_seq"),
        )
    )
    deactivated_ids = merged_state.filter(
        "last_inactive_seq IS NOT NULL"
        " AND (NOT began_inactive OR first_active_seq < last_inactive_seq)"
    ).selectExpr("id_usuario AS usuario_id")
    credentials = credentials.join(deactivated_ids, "usuario_id", "left_semi")
    draft.patch(_STATUS_STATE, merged_state)
    draft.patch(USERS, users.drop("estado").join(merged_state, "id_usuario"))
    draft.patch(CREDENTIALS, credentials.withColumn("estado", lit(INACTIVE)))
    quarantine(draft, validated)


def stream_rotate_passwords(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge password changes into the credentials. A late change never overwrites a newer one.

    Returns each credential with an accepted change, along with the `seq` of the latest one.
    """
    store = Store(spark, data_dir, store_dir)
    changes = stream_delivery(spark, data_dir, ACCOUNT_CHANGES, files_per_batch)
    commit_micro_batches(
        store,
        "stream_rotate_passwords",
        changes.filter("kind = 'password'"),
        _merge_passwords,
    )
    rotated = store.read(_PASSWORD_VERSIONS).join(store.read(CREDENTIALS), "usuario_id")
    password_columns = ("hash_password", "salt", "ultimo_cambio", "requiere_reset")
    return rotated.select("usuario_id", "last_seq", *password_columns)


def _merge_passwords(draft: Draft, batch: DataFrame) -> None:
    changes = deduplicate_across_batches(draft, batch, "seq")
    users, credentials, versions = _read_batch_user_rows(
        draft, changes, _PASSWORD_VERSIONS
    )
    changes = rules.join_credential_status(changes, users, credentials)
    validated = materialize(rules.validate_changes(changes, "password"))
    latest_changes = rules.aggregate_by_credential(
        validated.filter(is_accepted()),
        rules.latest_password_update(),
        F.max("seq").alias("last_seq"),
    )
    current_versions = versions.withColumnRenamed("last_seq", "standing_seq")
    updates = latest_changes.join(current_versions, "usuario_id", "left")
    updates = materialize(
        updates.filter("standing_seq IS NULL OR last_seq > standing_seq")
    )
    rotated = update_by_key(credentials, updates, "usuario_id")
    draft.patch(CREDENTIALS, rotated.filter("is_changed"))
    draft.patch(_PASSWORD_VERSIONS, updates)
    quarantine(draft, validated)


def stream_last_login(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each credential's last login time and return it with the accepted login count.

    An inactive user's active credential cannot be updated, so its logins are rejected.
    """
    store = Store(spark, data_dir, store_dir)
    changes = stream_delivery(spark, data_dir, ACCOUNT_CHANGES, files_per_batch)
    logins = changes.filter("kind = 'login'").select(
        "seq", "kind", "id_usuario", "changed_at"
    )
    commit_micro_batches(store, "stream_last_login", logins, _merge_logins)
    return (
        store.read(CREDENTIALS)
        .join(store.read(_LOGIN_COUNTS), "usuario_id", "left")
        .select(
            "usuario_id",
            to_wall_clock("ultima_sesion").alias("ultima_sesion"),
            "logins",
        )
        .fillna(0, ["logins"])
    )


def _merge_logins(draft: Draft, batch: DataFrame) -> None:
    logins = deduplicate_across_batches(draft, batch, "seq")
    users, credentials, counts = _read_batch_user_rows(draft, logins, _LOGIN_COUNTS)
    # All of a user's logins have the same validation result, so aggregate first and validate once.
    user_logins = logins.groupBy("id_usuario", "kind").agg(
        F.max(to_instant("changed_at")).alias("latest"), count("*").alias("new_logins")
    )
    user_logins = rules.join_credential_status(user_logins, users, credentials)
    accepted = rules.validate_changes(user_logins, "login").filter(is_accepted())
    accepted = materialize(
        accepted.selectExpr("id_usuario AS usuario_id", "latest", "new_logins")
    )
    matched_credentials = credentials.join(accepted, "usuario_id")
    last_login = greatest("ultima_sesion", "latest")
    draft.patch(
        CREDENTIALS, matched_credentials.withColumn("ultima_sesion", last_login)
    )
    counts = accepted.join(counts, "usuario_id", "left")
    draft.patch(
        _LOGIN_COUNTS, counts.withColumn("logins", expr("nvl(logins, 0) + new_logins"))
    )


def _read_batch_user_rows(
    draft: Draft, changes: DataFrame, state_table: Table
) -> list[DataFrame]:
    """Read users, credentials and the stream's state table, filtered to the users in the batch."""
    user_ids, _ = materialize_to_parquet(changes.select("id_usuario").distinct())
    join_keys = (
        (USERS, "id_usuario"),
        (CREDENTIALS, "usuario_id"),
        (state_table, state_table.key),
    )
    return [
        lookup_join(draft.read(table), user_ids.toDF(key), key, "left_semi")
        for table, key in join_keys
    ]
