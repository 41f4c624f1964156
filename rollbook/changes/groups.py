"""Atomically apply groups of changes that were submitted together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from rollbook.changes import rules
from rollbook.changes.credentials import validate_credential_changes
from rollbook.operators.constraints import reject_rows
from rollbook.operators.intake import filter_new_updates
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.updates import update_by_key
from rollbook.operators.writes import quarantine, write_changes
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Store
from rollbook.sources.tables import ACCOUNT_CHANGES, CREDENTIALS, USERS

# Change kinds that determine whether a group commits or rolls back.
GROUP_KINDS = ("first_name", "credential_status")
ROLLED_BACK = "group:rolled_back"


def atomic_change_groups(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply each group of name and credential status changes only if none of them is rejected.

    A change with no target row is a no-op, not a failure. Returns each group's outcome.
    """
    store = Store(spark, data_dir, store_dir)
    with store.commit("atomic_change_groups", ACCOUNT_CHANGES) as commit:
        users = commit.read(USERS)
        credentials = commit.read(CREDENTIALS)
        feed = filter_new_updates(
            commit, commit.read(ACCOUNT_CHANGES).filter(rules.is_kind(*GROUP_KINDS))
        )
        name_changes = rules.join_user_status(
            rules.get_distinct_changes(feed, "first_name"), users, "left"
        )
        status_changes = validate_credential_changes(
            commit, feed, "credential_status", how="left"
        )
        has_target = (
            "IF(kind = 'first_name', user_estado, credential_estado) IS NOT NULL"
        )
        validated = union_all(
            [rules.validate_changes(name_changes, "first_name"), status_changes]
        )
        validated = materialize(
            validated.withColumn("reason", expr(f"IF({has_target}, reason, NULL)"))
        )

        failed_groups = validated.filter("reason IS NOT NULL").selectExpr(
            "group_id", f"'{ROLLED_BACK}' AS failure"
        )
        outcomes = lookup_join(validated, failed_groups.distinct(), "group_id")
        outcomes = materialize(reject_rows(outcomes, "failure"))
        new_names = rules.aggregate_by_user(outcomes, rules.user_write("first_name"))
        new_statuses = rules.aggregate_by_credential(
            outcomes, rules.latest_credential_status()
        )
        write_changes(commit, USERS, update_by_key(users, new_names, "id_usuario"))
        write_changes(
            commit, CREDENTIALS, update_by_key(credentials, new_statuses, "usuario_id")
        )
        quarantine(commit, outcomes)
    return validated.groupBy("group_id").agg(
        count("*").alias("changes"),
        count("reason").alias("failed"),
        expr("min(seq) FILTER (WHERE reason IS NOT NULL) AS first_failed_seq"),
        expr("count(reason) = 0 AS committed"),
    )
