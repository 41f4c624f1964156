"""Create a store from exported tables, which may violate the source system's constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from rollbook.operators.constraints import (
    build_checks,
    is_accepted,
    unpivot_keys,
    find_key_violations,
    build_rejection_reason,
    reject_duplicates,
    validate,
)
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.text_keys import with_text_keys
from rollbook.operators.writes import quarantine_table_name, get_rejected_rows
from rollbook.sources.deliveries import read_delivery, validate_delivery_schema
from rollbook.sources.scratch import materialize
from rollbook.sources.spec import Table
from rollbook.sources.store import Store
from rollbook.sources.tables import CREDENTIALS, ERROR_LOG, USERS

_EXPORT_TABLES = (USERS, CREDENTIALS, ERROR_LOG)


def account_store_import(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the store with the valid exported rows and quarantine the rest.

    Users are deduplicated by username and by email, keeping the lowest id. Each credential must
    reference an accepted user. Returns import statistics for each table.
    """
    store = Store(spark, None, store_dir)
    for table in _EXPORT_TABLES:
        validate_delivery_schema(spark, data_dir, table)
    users, credentials, log = (
        read_delivery(spark, data_dir, table) for table in _EXPORT_TABLES
    )
    users = materialize(_validate_users(users))
    credentials = materialize(
        _validate_credentials(credentials, users.filter(is_accepted()))
    )
    with store.commit("account_store_import") as commit:
        commit.clear()
        for table, validated_df in zip(
            _EXPORT_TABLES, (users, credentials, validate(log, ERROR_LOG))
        ):
            commit.replace(table, validated_df.filter(is_accepted()))
            commit.replace(
                quarantine_table_name(table.name), get_rejected_rows(validated_df)
            )
    return union_all(_compute_import_stats(store, table) for table in _EXPORT_TABLES)


def _validate_users(users: DataFrame) -> DataFrame:
    users = users.withColumn("seq", col("id_usuario"))
    [keyed_users] = with_text_keys(USERS.unique, users)
    duplicates = find_key_violations(unpivot_keys(keyed_users, USERS.unique, "seq"))
    return reject_duplicates(validate(users, USERS), duplicates).drop("seq")


def _validate_credentials(credentials: DataFrame, users: DataFrame) -> DataFrame:
    user_ids = users.selectExpr("id_usuario AS usuario_id", "true AS has_user")
    checks = build_checks(CREDENTIALS, *CREDENTIALS.columns)
    checks["usuario_id:foreign_key"] = isnull("has_user")
    joined_df = lookup_join(credentials, user_ids, "usuario_id")
    return joined_df.select(
        *CREDENTIALS.columns, build_rejection_reason(checks).alias("reason")
    )


def _compute_import_stats(store: Store, table: Table) -> DataFrame:
    accepted_df = store.read(table).selectExpr(f"{table.key} AS id")
    quarantined_df = store.read(quarantine_table_name(table.name)).select("reason")
    return union_all([accepted_df, quarantined_df]).selectExpr(
        f"'{table.name}' AS table_name",
        "count(*) AS rows_read",
        "count(id) AS rows_kept",
        "count(reason) AS rows_quarantined",
        "max(id) AS max_id",
    )
