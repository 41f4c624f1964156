"""Streaming ingestion of new credentials and new users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.loads.credentials import coerce_statuses, with_user_status
from rollbook.loads.users import user_key_values
from rollbook.operators.constraints import (
    is_accepted,
    find_key_violations,
    reject_duplicates,
    validate,
)
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.text_keys import filter_candidate_matches
from rollbook.operators.writes import quarantine
from rollbook.sources.deliveries import stream_delivery
from rollbook.sources.scratch import materialize_to_parquet
from rollbook.sources.spec import Table
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import CREDENTIAL_BATCH, USER_BATCH, USERS
from rollbook.streaming.follow import (
    deduplicate_across_batches,
    commit_micro_batches,
    run_available_now,
)

ACCEPTED_USERS = Table.internal(
    "admitted_users",
    seq="bigint",
    username="string",
    nombre="string",
    apellido="string",
    email="string",
    estado="string",
    fecha_registro="timestamp_ntz",
)
# Unique keys of every valid row so far. Accepted or not, each row blocks later duplicates.
_SIGNUP_CLAIMS = Table.internal(
    "signup_claims", seq="bigint", username="string", email="string"
)


def stream_coerce_credentials(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream credentials to a Parquet sink, deactivating those of inactive users.

    No other validation or deduplication is applied. Returns all rows written so far.
    """
    store = Store(spark, data_dir, store_dir)
    source_stream = stream_delivery(spark, data_dir, CREDENTIAL_BATCH, files_per_batch)
    coerced = coerce_statuses(
        with_user_status(source_stream, store.read(USERS))
    ).select("seq", "usuario_id", "estado", "hash_password", "salt", "coerced")
    output_path = f"{store.stream_folder('stream_coerce_credentials')}/credentials"
    writer = coerced.writeStream.format("parquet").option("path", output_path)
    run_available_now(store, "stream_coerce_credentials", writer)
    return spark.read.schema(coerced.schema).parquet(output_path)


def stream_insert_users(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain and return a table of accepted users, unique across all batches and stored users.

    A valid row is accepted unless a stored user or a valid row with a lower `seq` has its username
    or email. A late-arriving row therefore evicts conflicting rows with a higher `seq`.
    """
    store = Store(spark, data_dir, store_dir)
    source_stream = stream_delivery(spark, data_dir, USER_BATCH, files_per_batch)
    signups = ACCEPTED_USERS.conform(
        source_stream.withColumnRenamed("received_at", "fecha_registro")
    )
    commit_micro_batches(store, "stream_insert_users", signups, _insert_user_batch)
    return store.read(ACCEPTED_USERS)


def _insert_user_batch(draft: Draft, batch: DataFrame) -> None:
    validated = validate(deduplicate_across_batches(draft, batch, "seq"), USERS)
    new_claims = _SIGNUP_CLAIMS.conform(validated.filter(is_accepted()))
    # Only keys in this batch can cause a new conflict, so find the rows matching them in one scan.
    users = draft.read(USERS).select("id_usuario", *USERS.unique)
    candidates = union_all([draft.read(_SIGNUP_CLAIMS), users])
    candidates = filter_candidate_matches(
        candidates, USERS.unique, new_claims.select(*USERS.unique)
    )
    prior_claims = candidates.filter("seq IS NOT NULL")
    combined_claims = union_all(
        [prior_claims, new_claims.withColumn("is_new", lit(True))]
    )
    claimed_keys, stored_keys = user_key_values(
        combined_claims, candidates.filter("seq IS NULL"), "is_new"
    )
    batch_keys = claimed_keys.filter("is_new").select("key_name", "value").distinct()
    claimed_keys, stored_keys = (
        lookup_join(keys, batch_keys, batch_keys.columns, "left_semi")
        for keys in (claimed_keys, stored_keys)
    )
    violations, _ = materialize_to_parquet(
        find_key_violations(claimed_keys, stored_keys)
    )

    checked = reject_duplicates(validated, violations)
    displaced = draft.read(ACCEPTED_USERS).join(violations, "seq", "left_semi")
    draft.append(_SIGNUP_CLAIMS, new_claims)
    draft.patch(ACCEPTED_USERS, checked.filter(is_accepted()), drops=displaced)
    quarantine(
        draft,
        union_all([checked, displaced.withColumn("reason", lit("seq:displaced"))]),
    )
