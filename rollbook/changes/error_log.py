"""Record failures in the error log. Entries never include submitted values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    format_string,
    lit,
    sequence,
    when,
)

from rollbook.changes import rules
from rollbook.changes.credentials import validate_credential_changes
from rollbook.functions.attempts import (
    ACTIVATION_PROCEDURE,
    DEADLOCK_CODE,
    DEADLOCK_STATE,
    MAX_ATTEMPTS,
    deadlock_count,
)
from rollbook.operators.constraints import (
    build_error_columns,
    build_field_rules,
    is_accepted,
)
from rollbook.operators.intake import filter_new_requests
from rollbook.operators.writes import assign_ids
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import (
    ACCOUNT_CHANGES,
    ACTIVATION_CALLS,
    CREDENTIALS,
    ERROR_LOG,
)

# Log message templates used by the activation procedure.
_DEADLOCK_MESSAGE = "Deadlock al cambiar activo. Intento %d"
_RETRIES_EXHAUSTED_MESSAGE = (
    "FALLO DEFINITIVO: No se pudo cambiar activo de usuario %d tras %d intentos"
)


def build_deadlock_entries(calls: DataFrame, key: str) -> DataFrame:
    """Build a warning per deadlock and an error if retries run out. Sort keys are `key`, `entry`.

    Each warning records the number of the next attempt, so the values range from 2 to 4.
    """
    deadlocks = col("deadlocks")
    entry_number = col("entry")
    entry_count = deadlocks + (deadlocks == MAX_ATTEMPTS).cast("int")
    is_exhausted = entry_number > MAX_ATTEMPTS
    attempt = when(is_exhausted, MAX_ATTEMPTS).otherwise(entry_number + 1)
    message = when(
        is_exhausted, format_string(_RETRIES_EXHAUSTED_MESSAGE, "id_usuario", attempt)
    )
    return (
        calls.withColumn("deadlocks", deadlock_count())
        .filter("id_usuario IS NOT NULL AND deadlocks > 0")
        .select(key, "called_at", "id_usuario", "deadlocks")
        .distinct()
        .withColumn("entry", explode(sequence(lit(1), entry_count)))
        .select(
            key,
            "entry",
            col("called_at").alias("fecha_hora"),
            lit(ACTIVATION_PROCEDURE).alias("procedimiento"),
            when(is_exhausted, "ERROR").otherwise("WARN").alias("nivel"),
            lit(DEADLOCK_CODE).alias("codigo_sql"),
            lit(DEADLOCK_STATE).alias("estado_sql"),
            message.otherwise(format_string(_DEADLOCK_MESSAGE, attempt)).alias(
                "mensaje_error"
            ),
            attempt.alias("intentos"),
        )
    )


def build_rejection_entries(validated: DataFrame, procedure: Column) -> DataFrame:
    """Build an error per rejected row, timestamped with `changed_at`. The sort key is `seq`."""
    rejected = validated.filter(~is_accepted()).withColumns(build_error_columns())
    return rejected.select(
        "seq",
        col("changed_at").alias("fecha_hora"),
        procedure.alias("procedimiento"),
        lit("ERROR").alias("nivel"),
        "codigo_sql",
        "estado_sql",
        expr(
            "concat_ws(' for user ', 'Refused by ' || reason, id_usuario) AS mensaje_error"
        ),
        lit(1).alias("intentos"),
    )


def append_entries(
    commit: Draft, entries: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append the entries to the error log and return them with their assigned ids."""
    entries_with_ids = assign_ids(commit, ERROR_LOG, materialize(entries), order_by)
    commit.append(ERROR_LOG, entries_with_ids)
    return entries_with_ids


def activation_deadlock_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Log the deadlocks and final failures of activation calls; return the new entries."""
    store = Store(spark, data_dir, store_dir)
    with store.commit("activation_deadlock_log", ACTIVATION_CALLS) as commit:
        deadlocked = commit.read(ACTIVATION_CALLS).filter(deadlock_count() > 0)
        entries = build_deadlock_entries(
            filter_new_requests(commit, deadlocked, "call_id"), "call_id"
        )
        logged = append_entries(commit, entries, ["call_id", "entry"])
    return logged.select("call_id", *ERROR_LOG.columns)


def refused_change_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Log rejected password and credential status changes; return the new entries."""
    with Store(spark, data_dir, store_dir).commit(
        "refused_change_log", ACCOUNT_CHANGES
    ) as commit:
        kinds = ("password", "credential_status")
        feed = filter_new_requests(
            commit, commit.read(ACCOUNT_CHANGES).filter(rules.is_kind(*kinds))
        )
        validated = validate_credential_changes(commit, feed, *kinds)
        # The log distinguishes a status that exceeds the column length from an unknown status.
        too_long = build_field_rules(CREDENTIALS.field("estado"), "new_value")["length"]
        length_reason = when(
            rules.is_kind("credential_status") & too_long, "estado:length"
        )
        validated = validated.withColumn("reason", coalesce(length_reason, "reason"))
        logged = append_entries(
            commit, build_rejection_entries(validated, col("kind")), ["seq"]
        )
    return logged.select("seq", *ERROR_LOG.columns)
