"""Deduplicate requests across job runs, even if feed files are touched, redelivered or replaced.

Each job records the requests it has seen in the same commit as their effects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from rollbook.operators.joins import filter_to_key_range, lookup_join
from rollbook.operators.writes import quarantine_table_name
from rollbook.sources.scratch import materialize_to_parquet
from rollbook.sources.store import Draft


def seen_table_name(job: str) -> str:
    """Return the name of the table that tracks the requests a job has seen."""
    return f"{job}_seen"


def late_updates_table_name(job: str) -> str:
    """Return the name of the table that stores a job's late-arriving updates."""
    return f"overtaken_{job}"


def filter_new_requests(commit: Draft, df: DataFrame, key: str = "seq") -> DataFrame:
    """Return rows with unseen keys and mark them as seen. Duplicates within the batch are kept."""
    df = _filter_unseen(commit, df, [key])
    commit.append(seen_table_name(commit.job), df.select(key))
    return df


def filter_new_updates(
    commit: Draft,
    df: DataFrame,
    order_by: Sequence[str] = ("seq",),
    subject: Sequence[str] = ("id_usuario", "kind"),
) -> DataFrame:
    """Like `filter_new_requests`, for updates where the latest row per `subject` takes precedence.

    The last `order_by` column is the request key. A row redelivered with different values is a
    correction and counts as new. A row is routed to the late updates table if a previous run
    accepted a later update for the same subject.
    """
    df = _filter_unseen(
        commit, df.selectExpr("*", "xxhash64(*) AS digest"), [order_by[-1], "digest"]
    )
    on_time_df = df.drop("digest")
    if commit.holds(seen_table_name(commit.job)):
        joined_df, _ = materialize_to_parquet(
            lookup_join(
                df, _get_latest_accepted(commit, df, order_by, subject), subject
            )
        )
        is_late = coalesce(struct(*order_by) < col("standing"), lit(False))
        commit.append(
            late_updates_table_name(commit.job),
            joined_df.filter(is_late).select(*on_time_df.columns),
        )
        on_time_df = joined_df.filter(~is_late).select(*on_time_df.columns)
    commit.append(seen_table_name(commit.job), df.select(*order_by, *subject, "digest"))
    return on_time_df


def _filter_unseen(
    commit: Draft, df: DataFrame, dedup_keys: Sequence[str]
) -> DataFrame:
    """Drop rows that match the job's seen table on `dedup_keys`.

    The first of `dedup_keys` is the request key. Only its range in `df` is read from that table.
    """
    if not commit.holds(seen_table_name(commit.job)):
        return df
    seen_df = filter_to_key_range(
        commit.read(seen_table_name(commit.job)), df, dedup_keys[0]
    ).select(*dedup_keys)
    return materialize_to_parquet(
        lookup_join(df, seen_df.distinct(), dedup_keys, "left_anti").select(*df.columns)
    )[0]


def _get_latest_accepted(
    commit: Draft, df: DataFrame, order_by: Sequence[str], subject: Sequence[str]
) -> DataFrame:
    """Return the latest previously accepted request for each subject in `df`."""
    key = order_by[-1]
    seen_df = commit.read(seen_table_name(commit.job))
    history_df = lookup_join(
        seen_df, df.select(*subject).distinct(), subject, "left_semi"
    ).distinct()
    accepted_df = history_df.select(key).exceptAll(
        commit.read(quarantine_table_name(commit.job)).select(key)
    )
    latest = F.max(struct(*order_by)).alias("standing")
    return history_df.join(accepted_df, key, "left_semi").groupBy(*subject).agg(latest)
