"""Shared helpers for write jobs: writing changes, assigning ids and quarantining rejected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from rollbook.operators.constraints import build_error_columns, is_accepted
from rollbook.operators.timeline import number_rows
from rollbook.sources.scratch import materialize_to_parquet
from rollbook.sources.spec import Table
from rollbook.sources.store import Draft


class ConstraintViolation(ValueError):
    """Raised when a strict load rejects a row. Nothing is written."""


def get_max_id(draft: Draft, table: Table) -> int:
    """Return the table's highest stored or retired id, with a minimum of zero."""
    max_stored_id = draft.read(table).agg(F.max(table.key)).first()[0]
    return max(max_stored_id or 0, get_max_retired_id(draft, table))


def get_max_retired_id(draft: Draft, table: Table) -> int:
    """Return the highest id passed to `retire_ids`, with a minimum of zero."""
    return draft.marks.get(f"last_id:{table.name}", 0)


def retire_ids(draft: Draft, table: Table, max_id: int) -> None:
    """Advance the high-water mark so ids up to `max_id` are never assigned, even if unused."""
    draft.marks[f"last_id:{table.name}"] = max(max_id, get_max_retired_id(draft, table))


def assign_ids(
    draft: Draft,
    table: Table,
    df: DataFrame,
    order: Sequence[str],
    only: Column | None = None,
) -> DataFrame:
    """Fill the table's key column with new sequential ids in `order`; see `number_rows`."""
    return number_rows(df, order, table.key, get_max_id(draft, table), only)


def write_changes(
    draft: Draft, table: Table, df: DataFrame, removed_keys: DataFrame | None = None
) -> None:
    """Save `df` as the table. If it is already stored, only rows flagged `is_changed` are written.

    `removed_keys` holds the previous keys of rows that were deleted or rekeyed.
    """
    if not draft.holds(table):
        draft.replace(table, df)
    elif removed_keys is None:
        draft.patch(table, df.filter("is_changed"))
    else:
        changed, _ = materialize_to_parquet(table.conform(df.filter("is_changed")))
        draft.patch(table, changed, drops=changed.select(table.key).union(removed_keys))


def quarantine_table_name(job: str) -> str:
    """Return the name of the table that stores a job's rejected rows."""
    return f"quarantine_{job}"


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their error codes."""
    return validated_df.filter(~is_accepted()).withColumns(build_error_columns())


def quarantine(draft: Draft, validated_df: DataFrame) -> None:
    """Append the rejected rows to the job's quarantine table."""
    draft.append(quarantine_table_name(draft.job), get_rejected_rows(validated_df))


def require_all_accepted(validated_df: DataFrame) -> None:
    """Raise `ConstraintViolation` if any row is rejected, reporting the first by `seq`."""
    rejected_df = validated_df.filter(~is_accepted())
    count, seq, reason = rejected_df.agg(
        F.count("*"), F.min("seq"), min_by("reason", "seq")
    ).first()
    if count:
        raise ConstraintViolation(
            f"{count} rows refused; the first is seq {seq} ({reason})"
        )
