"""Batch credential updates, validated against the stored user table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from rollbook.changes import rules
from rollbook.loads.credentials import coerce_statuses, with_user_status
from rollbook.operators.constraints import is_accepted
from rollbook.operators.intake import filter_new_updates
from rollbook.operators.timeline import ChunkedWindow, previous_non_null
from rollbook.operators.updates import update_by_key
from rollbook.operators.writes import quarantine, write_changes
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import ACCOUNT_CHANGES, CREDENTIALS, USERS


def validate_credential_changes(
    commit: Draft, changes: DataFrame, *kinds: str, how: str = "inner"
) -> DataFrame:
    """Deduplicate changes of the given kinds and validate them against the commit's snapshot."""
    changes = rules.get_distinct_changes(changes, *kinds)
    changes = rules.join_credential_status(
        changes, commit.read(USERS), commit.read(CREDENTIALS), how
    )
    return rules.validate_changes(changes, *kinds)


def apply_password_changes(commit: Draft, changes: DataFrame) -> DataFrame:
    """Write the password changes; return credentials with `applied` and `refused` counts."""
    validated = materialize(validate_credential_changes(commit, changes, "password"))
    updates = rules.aggregate_by_credential(
        validated,
        rules.latest_password_update(),
        count_if(is_accepted()).alias("applied"),
        count("reason").alias("refused"),
    )
    credentials = update_by_key(commit.read(CREDENTIALS), updates, "usuario_id")
    write_changes(commit, CREDENTIALS, credentials)
    quarantine(commit, validated)
    return credentials.fillna(0, ["applied", "refused"])


def rotate_passwords(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply password changes: store hash and salt as is, set the timestamp, clear the reset flag.

    Returns every credential's resulting values with counts of applied and rejected changes.
    """
    with Store(spark, data_dir, store_dir).commit(
        "rotate_passwords", ACCOUNT_CHANGES
    ) as commit:
        feed = commit.read(ACCOUNT_CHANGES).filter(rules.is_kind("password"))
        credentials = apply_password_changes(commit, filter_new_updates(commit, feed))
    updated_columns = ("hash_password", "salt", "ultimo_cambio", "requiere_reset")
    return credentials.select("usuario_id", *updated_columns, "applied", "refused")


def guard_credential_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply credential status changes, rejecting activations for inactive users.

    Returns each change's outcome and the credential's status immediately after it.
    """
    store = Store(spark, data_dir, store_dir)
    with store.commit("guard_credential_updates", ACCOUNT_CHANGES) as commit:
        feed = filter_new_updates(
            commit, commit.read(ACCOUNT_CHANGES).filter("kind = 'credential_status'")
        )
        changes = validate_credential_changes(
            commit, feed, "credential_status", how="left"
        )
        changes = materialize(changes)
        matched = changes.filter("credential_estado IS NOT NULL")
        updates = rules.aggregate_by_credential(
            matched, rules.latest_credential_status()
        )
        credentials = update_by_key(commit.read(CREDENTIALS), updates, "usuario_id")
        write_changes(commit, CREDENTIALS, credentials)
        quarantine(commit, matched)

    outcomes = changes.selectExpr(
        "*",
        """CASE WHEN credential_estado IS NULL THEN 'no_credential'
                WHEN reason IS NULL THEN 'applied'
                WHEN reason = 'estado:inactive_user' THEN 'refused'
                ELSE 'invalid' END AS outcome""",
    )
    applied_status = expr("IF(outcome = 'applied', new_value, NULL)")
    window = ChunkedWindow(changes, ["id_usuario"], ["seq"])
    with_previous = window.scan(
        outcomes, cheap=True, earlier=previous_non_null(applied_status)
    )
    status_after = coalesce(applied_status, "earlier", "credential_estado")
    return with_previous.select(
        "seq", "id_usuario", "outcome", status_after.alias("estado_after")
    )


def status_invariant_repair(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deactivate the active credentials of inactive users and return the affected rows."""
    with Store(spark, data_dir, store_dir).commit("status_invariant_repair") as commit:
        credentials = with_user_status(commit.read(CREDENTIALS), commit.read(USERS))
        repaired = coerce_statuses(credentials.withColumn("old_estado", col("estado")))
        write_changes(
            commit, CREDENTIALS, repaired.withColumnRenamed("coerced", "is_changed")
        )
    return repaired.filter("coerced").selectExpr(
        "id_credencial", "usuario_id", "old_estado", "estado AS new_estado"
    )
