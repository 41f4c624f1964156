"""Credential loads. Each credential must reference an existing user, with at most one per user.

Inserting an active credential for an inactive user silently coerces it to inactive, whereas an
equivalent update is rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit

from rollbook.functions.status import violates_status_rule, coerced_status
from rollbook.operators.constraints import (
    apply_defaults,
    is_accepted,
    build_rejection_reason,
    reject_rows,
    validate,
)
from rollbook.operators.intake import filter_new_requests, filter_new_updates
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.updates import last_write, update_by_key
from rollbook.operators.writes import (
    assign_ids,
    quarantine,
    require_all_accepted,
    write_changes,
)
from rollbook.sources.scratch import materialize
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import CREDENTIAL_BATCH, CREDENTIALS, USERS


def with_user_status(credentials: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's status to each credential as `user_estado`, or null if no user matches."""
    statuses = users.selectExpr("id_usuario AS usuario_id", "estado AS user_estado")
    return lookup_join(credentials, statuses, "usuario_id")


def coerce_statuses(credentials: DataFrame) -> DataFrame:
    """Coerce `estado` based on `user_estado`, and flag the changed rows as `coerced`."""
    return credentials.withColumns(
        {
            "coerced": violates_status_rule("user_estado", "estado"),
            "estado": coerced_status("user_estado", "estado"),
        }
    )


def classify_credentials(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Validate rows against the column and foreign key constraints. Requires `user_estado`.

    `is_new` flags the first accepted row for each user without an existing credential.
    """
    foreign_key_reason = build_rejection_reason(
        {"usuario_id:foreign_key": isnull("user_estado")}
    )
    df = materialize(reject_rows(validate(df, CREDENTIALS), foreign_key_reason))
    inserts = (
        df.filter(is_accepted())
        .groupBy("usuario_id")
        .agg(F.min("seq").alias("seq"))
        .join(existing, "usuario_id", "left_anti")
        .selectExpr("seq", "true AS is_new")
    )
    return materialize(df.join(inserts, "seq", "left").fillna(False, ["is_new"]))


def reject_duplicate_credentials(classified: DataFrame) -> DataFrame:
    """Reject otherwise valid rows that violate the unique constraint on `usuario_id`."""
    return reject_rows(
        classified, build_rejection_reason({"usuario_id:unique": ~col("is_new")})
    )


def assign_defaults_and_ids(commit: Draft, classified: DataFrame) -> DataFrame:
    """Assign ids to new rows, then coerce statuses and apply defaults to all rows."""
    with_ids = assign_ids(commit, CREDENTIALS, classified, ["seq"], only=col("is_new"))
    return apply_defaults(coerce_statuses(with_ids), CREDENTIALS)


def add_credentials(
    commit: Draft, batch: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Insert the first valid row per user with no credential; return all rows with their results."""
    validated = reject_duplicate_credentials(_classify_batch(commit, batch))
    if strict:
        require_all_accepted(validated)
    prepared = assign_defaults_and_ids(commit, validated)
    commit.append(CREDENTIALS, prepared.filter("is_new"))
    quarantine(commit, validated.select(*batch.columns, "reason"))
    return prepared


def insert_credentials(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Load a batch of credentials and return the outcome of each row.

    Rejected rows are quarantined. If `strict`, any rejected row fails the job before it writes.
    """
    with Store(spark, data_dir, store_dir).commit(
        "insert_credentials", CREDENTIAL_BATCH
    ) as commit:
        batch = filter_new_requests(commit, commit.read(CREDENTIAL_BATCH))
        results = add_credentials(commit, batch, strict=strict)
    return results.selectExpr(
        "seq",
        "usuario_id",
        """CASE WHEN is_new THEN 'inserted'
                WHEN reason = 'usuario_id:unique' THEN 'duplicate'
                WHEN reason = 'usuario_id:foreign_key' THEN 'no_user'
                ELSE 'invalid' END AS outcome""",
        "IF(is_new, coerced, NULL) AS coerced",
        "IF(is_new, estado, NULL) AS estado",
        "id_credencial",
    )


def upsert_credentials(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert a batch: insert each user's first credential and apply later rows as updates.

    Returns every credential with its final values, an `inserted` flag and its accepted update count.
    """
    with Store(spark, data_dir, store_dir).commit(
        "upsert_credentials", CREDENTIAL_BATCH
    ) as commit:
        is_update = ~col("is_new")
        status_check = {
            "estado:inactive_user": is_update
            & violates_status_rule("user_estado", "estado")
        }
        batch = filter_new_updates(
            commit, commit.read(CREDENTIAL_BATCH), subject=["usuario_id"]
        )
        validated = reject_rows(
            _classify_batch(commit, batch), build_rejection_reason(status_check)
        )
        inserts = CREDENTIALS.conform(
            assign_defaults_and_ids(commit, validated.filter("is_new"))
        )
        credentials = union_all(
            [
                commit.read(CREDENTIALS).withColumn("inserted", lit(False)),
                inserts.withColumn("inserted", lit(True)),
            ]
        )
        update_columns = {
            column: column for column in ("estado", "hash_password", "salt")
        }
        updates = (
            validated.filter(is_accepted() & is_update)
            .groupBy("usuario_id")
            .agg(
                last_write(lit(True), **update_columns).alias("sent"),
                count("*").alias("updates"),
            )
        )
        merged = update_by_key(credentials, updates, "usuario_id")
        merged = merged.withColumn("is_changed", expr("is_changed OR inserted"))
        write_changes(commit, CREDENTIALS, merged)
        quarantine(commit, validated.select(*CREDENTIAL_BATCH.columns, "reason"))
    return merged.select("usuario_id", *update_columns, "inserted", "updates").fillna(
        0, ["updates"]
    )


def _classify_batch(commit: Draft, batch: DataFrame) -> DataFrame:
    return classify_credentials(
        with_user_status(batch.distinct(), commit.read(USERS)), commit.read(CREDENTIALS)
    )
