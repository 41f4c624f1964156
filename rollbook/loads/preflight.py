"""Pre-load checks that report constraint violations in incoming users and credentials."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.loads.users import user_key_values
from rollbook.operators.constraints import (
    find_field_violations,
    unpivot_keys,
    find_key_violations,
)
from rollbook.operators.joins import lookup_join, union_all
from rollbook.sources.store import Store
from rollbook.sources.tables import CREDENTIAL_BATCH, CREDENTIALS, USER_BATCH, USERS

# The name of the unique constraint on each column.
_CONSTRAINT_NAMES = {
    "username": "uq_usuario_username",
    "email": "uq_usuario_email",
    "usuario_id": "uq_credencial_usuario",
}


def batch_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all required-field, length and status violations in the user and credential batches."""
    store = Store(spark, data_dir)
    violations = union_all(
        find_field_violations(store.read(batch), table).select(
            lit(batch.name).alias("table_name"), "*"
        )
        for batch, table in ((USER_BATCH, USERS), (CREDENTIAL_BATCH, CREDENTIALS))
    )
    return violations.distinct()


def primary_key_violations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return incoming users whose explicit id already exists or appears earlier in the batch."""
    store = Store(spark, data_dir, store_dir)
    explicit_ids = (
        store.read(USER_BATCH)
        .filter("wanted_id != 0")
        .selectExpr("seq", "wanted_id AS id_key")
    )
    existing_ids = store.read(USERS).selectExpr(
        "id_usuario AS stored_id", "id_usuario AS id_key"
    )
    conflicts = find_key_violations(
        unpivot_keys(explicit_ids.distinct(), ["id"], "seq"),
        unpivot_keys(existing_ids, ["id"], "stored_id"),
    )
    return conflicts.selectExpr(
        "seq",
        "value AS wanted_id",
        "IF(stored_id IS NULL, 'batch', 'stored') AS conflict",
        "first_seq",
    )


def unique_key_violations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return unique constraint violations for incoming usernames, emails and credential user ids.

    All rows are checked, including invalid ones. `stored_id` is the lowest existing id with the
    conflicting value, and `first_seq` identifies the first incoming row with it.
    """
    store = Store(spark, data_dir, store_dir)
    user_violations = find_key_violations(
        *user_key_values(store.read(USER_BATCH), store.read(USERS))
    )
    user_key_expr = "usuario_id AS usuario_id_key"
    incoming = store.read(CREDENTIAL_BATCH).selectExpr("seq", user_key_expr)
    existing = store.read(CREDENTIALS).selectExpr(
        "id_credencial AS stored_id", user_key_expr
    )
    credential_violations = find_key_violations(
        unpivot_keys(incoming, CREDENTIALS.unique, "seq"),
        unpivot_keys(existing, CREDENTIALS.unique, "stored_id"),
    )
    violations = union_all(
        df.selectExpr("key_name AS constraint_name", "seq", "stored_id", "first_seq")
        for df in (user_violations, credential_violations)
    )
    return violations.distinct().replace(_CONSTRAINT_NAMES, subset=["constraint_name"])


def foreign_key_violations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return incoming credentials, including invalid ones, that reference a nonexistent user."""
    store = Store(spark, data_dir, store_dir)
    credentials = store.read(CREDENTIAL_BATCH).filter("usuario_id IS NOT NULL")
    users = store.read(USERS).selectExpr("id_usuario AS usuario_id")
    return (
        lookup_join(credentials, users, "usuario_id", "left_anti")
        .select("seq", "usuario_id")
        .distinct()
    )
