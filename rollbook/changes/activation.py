"""Apply calls that set a user's `activo` flag, independent of user and credential status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, when

from rollbook.functions.attempts import call_outcome
from rollbook.operators.constraints import is_accepted
from rollbook.operators.intake import filter_new_updates
from rollbook.operators.joins import lookup_join
from rollbook.operators.updates import last_write, update_by_key
from rollbook.operators.writes import quarantine, write_changes
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import ACTIVATION_CALLS, USERS


def call_failure_reason() -> Column:
    """Return a call's failure reason, or null if it succeeded."""
    outcome = call_outcome()
    return (
        when(outcome["exhausted"], "attempts:deadlocks")
        .when(isnull("nuevo_activo"), "activo:not_null")
        .when(~outcome["succeeded"], "attempts:failed")
    )


def apply_activation_calls(commit: Draft, calls: DataFrame) -> DataFrame:
    """Apply the calls to the user table; return users with `succeeded` and `failed` counts."""
    users = commit.read(USERS)
    validated = materialize(
        calls.distinct().withColumn("reason", call_failure_reason())
    )
    updates = validated.groupBy("id_usuario").agg(
        last_write(is_accepted(), "call_id", activo="nuevo_activo").alias("flag"),
        count_if(is_accepted()).alias("succeeded"),
        count("reason").alias("failed"),
    )
    updated = update_by_key(users, updates, "id_usuario")
    write_changes(commit, USERS, updated)
    quarantine(commit, lookup_join(validated, users, "id_usuario", "left_semi"))
    return updated.fillna(0, ["succeeded", "failed"])


def set_active_with_retry(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply activation calls, each of which was allowed up to three attempts on deadlock.

    Returns every user's flag and status with counts of successful and failed calls.
    """
    store = Store(spark, data_dir, store_dir)
    with store.commit("set_active_with_retry", ACTIVATION_CALLS) as commit:
        calls = filter_new_updates(
            commit, commit.read(ACTIVATION_CALLS), ["call_id"], ["id_usuario"]
        )
        users = apply_activation_calls(commit, calls)
    return users.select("id_usuario", "activo", "estado", "succeeded", "failed")
