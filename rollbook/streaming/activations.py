"""Streaming jobs that monitor activation calls."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_trunc, expr, lit

from rollbook.functions.attempts import call_outcome
from rollbook.functions.times import to_epoch_micros
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.timeline import ChunkedWindow, max_before, previous_non_null
from rollbook.sources.deliveries import stream_delivery
from rollbook.sources.spec import Table
from rollbook.sources.store import Draft, Store
from rollbook.sources.tables import ACTIVATION_CALLS
from rollbook.streaming.follow import deduplicate_across_batches, commit_micro_batches

HOURLY_OUTCOMES = Table.internal(
    "hourly_activation_outcomes",
    hour_start="timestamp_ntz",
    calls="bigint",
    deadlocks="bigint",
    exhausted="bigint",
    succeeded="bigint",
)
# Keyed by user, so an upsert replaces all of that user's incidents.
DEADLOCK_INCIDENTS = Table.internal(
    "deadlock_incidents",
    id_usuario="bigint",
    started_at="timestamp_ntz",
    ended_at="timestamp_ntz",
    calls="bigint",
    exhausted="bigint",
)


def stream_activation_outcomes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of calls, deadlocks, calls that exhausted retries, and successes."""
    store = Store(spark, data_dir, store_dir)
    calls = stream_delivery(spark, data_dir, ACTIVATION_CALLS, files_per_batch)
    calls = calls.withColumns(
        {
            "hour_start": date_trunc("hour", "called_at"),
            "calls": lit(1),
            **call_outcome(),
        }
    )
    outcomes = calls.select("call_id", *HOURLY_OUTCOMES.columns)
    commit_micro_batches(
        store, "stream_activation_outcomes", outcomes, _update_hourly_counts
    )
    return store.read(HOURLY_OUTCOMES)


def _update_hourly_counts(draft: Draft, batch: DataFrame) -> None:
    calls = deduplicate_across_batches(draft, batch, "call_id")
    counts = union_all([draft.read(HOURLY_OUTCOMES), HOURLY_OUTCOMES.conform(calls)])
    totals = (F.sum(column).alias(column) for column in HOURLY_OUTCOMES.columns[1:])
    draft.replace(HOURLY_OUTCOMES, counts.groupBy("hour_start").agg(*totals))


def stream_deadlock_bursts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    gap_seconds: int = 600,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each user's deadlocked calls into incidents, split at gaps over `gap_seconds`.

    A late call may extend an incident or merge two into one. Returns all incidents so far.
    """
    store = Store(spark, data_dir, store_dir)
    merge_batch = partial(_merge_incidents, gap_seconds=gap_seconds)
    calls = stream_delivery(spark, data_dir, ACTIVATION_CALLS, files_per_batch)
    deadlocked = calls.withColumns(call_outcome()).filter(
        "id_usuario IS NOT NULL AND deadlocks > 0"
    )
    commit_micro_batches(store, "stream_deadlock_bursts", deadlocked, merge_batch)
    return store.read(DEADLOCK_INCIDENTS)


def _merge_incidents(draft: Draft, batch: DataFrame, gap_seconds: int) -> None:
    """Treat each new call as its own incident, then merge incidents at most `gap_seconds` apart."""
    new_incidents = deduplicate_across_batches(draft, batch, "call_id").selectExpr(
        "id_usuario",
        "called_at AS started_at",
        "called_at AS ended_at",
        "1L AS calls",
        "CAST(exhausted AS bigint) AS exhausted",
        "call_id",
    )
    user_ids = new_incidents.select("id_usuario").distinct()
    existing = lookup_join(
        draft.read(DEADLOCK_INCIDENTS), user_ids, "id_usuario", "left_semi"
    )
    intervals = union_all([existing, new_incidents]).withColumn(
        "start", to_epoch_micros("started_at")
    )

    window = ChunkedWindow(intervals, ["id_usuario"], ["start", "call_id"])
    intervals = window.scan(
        intervals,
        reach=max_before(to_epoch_micros("ended_at") + gap_seconds * 1_000_000),
    )
    incident_start = expr("IF(start <= reach, NULL, started_at)")
    incidents = (
        window.scan(intervals, opened=previous_non_null(incident_start))
        .groupBy("id_usuario", coalesce(incident_start, "opened").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("calls").alias("calls"),
            F.sum("exhausted").alias("exhausted"),
        )
    )
    draft.patch(DEADLOCK_INCIDENTS, incidents)
