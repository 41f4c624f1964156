"""Post-load data quality checks. Soft-deleted rows are included."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from rollbook.functions.status import status_of
from rollbook.functions.text import collated, is_blank
from rollbook.operators.accounts import join_accounts, find_orphan_credentials
from rollbook.operators.joins import union_all
from rollbook.operators.text_keys import merge_spellings
from rollbook.sources.store import Store
from rollbook.sources.tables import CREDENTIALS, USERS


def consistency_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return seven audit metrics covering row counts, orphans, cardinalities and blank names."""
    store = Store(spark, data_dir, store_dir)
    users = store.read(USERS)
    credentials = store.read(CREDENTIALS)
    # Pre-aggregate each table on its low-cardinality columns so only ids need a large shuffle.
    partial_counts = union_all(
        [
            users.groupBy("estado", "activo").agg(
                count("*").alias("users"),
                count_if(_has_blank_name()).alias("blank_names"),
            ),
            credentials.groupBy(col("estado").alias("credential_estado")).agg(
                count("*").alias("credentials")
            ),
            find_orphan_credentials(users, credentials).agg(
                count("*").alias("orphan_credentials")
            ),
        ]
    )
    count_columns = ("users", "credentials", "orphan_credentials", "blank_names")
    metrics = partial_counts.select(
        *(expr(f"coalesce(sum({column}), 0) AS {column}") for column in count_columns),
        count_distinct(collated("estado")).alias("user_statuses"),
        count_distinct(collated("credential_estado")).alias("credential_statuses"),
        count_distinct("activo").alias("activo_values"),
    )
    return metrics.unpivot([], metrics.columns, "check_name", "check_value")


def orphan_credentials(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return credentials that reference a nonexistent user."""
    store = Store(spark, data_dir, store_dir)
    return find_orphan_credentials(store.read(USERS), store.read(CREDENTIALS)).select(
        "id_credencial", "usuario_id"
    )


def users_without_credential(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return users who have no credential and are therefore excluded from account reports."""
    store = Store(spark, data_dir, store_dir)
    unmatched_users = join_accounts(
        store.read(USERS), store.read(CREDENTIALS), "left_anti"
    )
    return unmatched_users.select("id_usuario", "username", "fecha_registro", "estado")


def users_with_blank_names(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the users counted by the `blank_names` check, flagging which names are blank."""
    users = Store(spark, data_dir, store_dir).read(USERS)
    return users.filter(_has_blank_name()).select(
        "id_usuario",
        "username",
        is_blank("nombre").alias("blank_nombre"),
        is_blank("apellido").alias("blank_apellido"),
    )


def domain_values(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the distinct values of both status columns and the active flag.

    Spelling variants of a value are merged into the one that sorts first.
    """
    store = Store(spark, data_dir, store_dir)
    user_values = store.read(USERS).selectExpr(
        "stack(2, 'usuario.estado', estado, 'usuario.activo', CAST(activo AS string))"
        " AS (column_name, domain_value)"
    )
    credential_values = store.read(CREDENTIALS).selectExpr(
        "'credencial_acceso.estado' AS column_name", "estado AS domain_value"
    )
    distinct_values = union_all([user_values, credential_values]).distinct()
    return merge_spellings(distinct_values, "domain_value", ["column_name"])


def account_status_matrix(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count users and pending resets by active flag, user status and credential status.

    The flag and statuses are updated independently, so this shows where they are inconsistent.
    Statuses not in the catalog are reported as `OTHER`, and missing credentials as `NONE`.
    """
    store = Store(spark, data_dir, store_dir)
    other = lit("OTHER")
    no_credential = when(isnull("id_credencial"), "NONE")
    return (
        join_accounts(store.read(USERS), store.read(CREDENTIALS), "left")
        .withColumn("user_status", coalesce(status_of("estado"), other))
        .withColumn(
            "credential_status",
            coalesce(no_credential, status_of("credential_estado"), other),
        )
        .groupBy("activo", "user_status", "credential_status")
        .agg(count("*").alias("users"), count_if("requiere_reset").alias("resets"))
    )


def _has_blank_name() -> Column:
    return is_blank("nombre") | is_blank("apellido")
