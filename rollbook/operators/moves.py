"""Apply deletes and id changes in order, handling chains, swaps and reused ids.

A move is a row of `position`, `source` and `target`. It changes the id of the row currently at
`source` to `target` if that id is unused, or deletes the row if `target` is null. Each row is
tracked by its `origin`, which is its original id. `initial_state` holds the `id` and `origin` of
every row before any moves are applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by

from rollbook.operators import kernels
from rollbook.operators.contention import resolve_conflicts
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.timeline import ChunkedWindow, previous_non_null
from rollbook.sources.scratch import materialize, materialize_to_parquet

_MOVE_COLUMNS = ("position", "source", "target")


def resolve_moves(moves: DataFrame, initial_state: DataFrame) -> DataFrame:
    """Return the moves that succeed, each with its `origin`."""
    moves = moves.select(*_MOVE_COLUMNS)
    id_references = moves.selectExpr("explode(array(source, target)) AS id", "position")
    referenced_ids = materialize(
        union_all([id_references.filter("id IS NOT NULL"), initial_state])
        .groupBy("id")
        .agg(F.max("origin").alias("origin"), count("position").alias("mentions"))
        .filter("mentions > 0")
    )
    moves = _join_source_and_target(moves, referenced_ids)
    may_conflict = expr("greatest(source_mentions, target_mentions) > 1")
    state = referenced_ids.filter("origin IS NOT NULL").select("id", "origin")
    resolved = resolve_conflicts(
        _MoveResolver(), moves.filter(may_conflict).select(*_MOVE_COLUMNS), state
    )
    return materialize(
        union_all([_filter_feasible_moves(moves.filter(~may_conflict)), resolved])
    )


def get_final_ids(applied_moves: DataFrame) -> DataFrame:
    """Return the `final_id` (null if deleted) and id change count (`moves`) per moved `origin`."""
    return applied_moves.groupBy("origin").agg(
        max_by("target", "position").alias("final_id"), count("target").alias("moves")
    )


def with_origin(
    df: DataFrame, applied_moves: DataFrame, initial_state: DataFrame
) -> DataFrame:
    """Add the `origin` of the row that holds `id` just before `position`, or null if none does."""
    id_changes = applied_moves.selectExpr(
        "position",
        "true AS is_handover",
        "stack(2, source, CAST(NULL AS bigint), target, origin) AS (id, _arrived)",
    ).filter("id IS NOT NULL")
    # Exclude null ids, which can never match and would all land on a single skewed key.
    lookups = df.filter("id IS NOT NULL").withColumn("is_handover", lit(False))
    initial_events = initial_state.selectExpr(
        "id", "origin AS _arrived", "true AS is_handover"
    )
    events = union_all([lookups, id_changes, initial_events])
    scanned = ChunkedWindow(events, ["id"], ["position", "is_handover"]).scan(
        events,
        _holder=previous_non_null(expr("IF(is_handover, struct(_arrived), NULL)")),
    )
    resolved = scanned.filter("NOT is_handover").selectExpr(
        *df.columns, "_holder._arrived AS origin"
    )
    return union_all([resolved, df.filter("id IS NULL")])


def _join_source_and_target(
    moves: DataFrame, lookup_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join a lookup keyed by `id` on both ids, adding `source_<column>` and `target_<column>`."""
    for side in ("source", "target"):
        renames = {
            column: f"{side}_{column}"
            for column in lookup_df.columns
            if column not in extra_keys
        }
        moves = lookup_join(
            moves,
            lookup_df.withColumnsRenamed(renames | {"id": side}),
            [*extra_keys, side],
        )
    return moves


def _filter_feasible_moves(moves: DataFrame) -> DataFrame:
    feasible = moves.filter("source_origin IS NOT NULL AND target_origin IS NULL")
    return feasible.selectExpr(*_MOVE_COLUMNS, "source_origin AS origin")


class _MoveResolver:
    """Conflict resolver for moves. Its state maps each occupied `id` to that row's `origin`."""

    def drop_hopeless(self, pending: DataFrame, state: DataFrame) -> DataFrame:
        id_stats = union_all(
            [
                state,
                pending.selectExpr("source AS id", "position AS left_at"),
                pending.selectExpr("target AS id", "position AS entered_at"),
            ]
        )
        id_stats = id_stats.groupBy("id").agg(
            *(
                F.min(column).alias(column)
                for column in ("origin", "left_at", "entered_at")
            )
        )
        return (
            _join_source_and_target(pending, id_stats)
            .filter("source_origin IS NOT NULL OR source_entered_at < position")
            .filter("target_origin IS NULL OR target_left_at < position")
            .select(*_MOVE_COLUMNS)
        )

    def links(self, pending: DataFrame, state: DataFrame) -> DataFrame:
        return pending.selectExpr(
            "position", "source AS a", "coalesce(target, source) AS b"
        )

    def accept(self, requests: DataFrame, state: DataFrame) -> DataFrame:
        return _filter_feasible_moves(_join_source_and_target(requests, state))

    def at_best(self, pending: DataFrame) -> DataFrame:
        return pending.withColumn("origin", col("source"))

    def replay(
        self, requests: DataFrame, state: DataFrame, assumed: DataFrame | None
    ) -> DataFrame:
        if assumed is None:
            kernel_input = _join_source_and_target(requests, state)
        else:
            referenced_ids = requests.selectExpr(
                "group AS position", "explode(array(source, target)) AS id"
            )
            group_state, _ = materialize_to_parquet(
                with_origin(referenced_ids.distinct(), assumed, state)
            )
            group_state = group_state.withColumnRenamed("position", "group")
            kernel_input = _join_source_and_target(requests, group_state, "group")
        schema = _filter_feasible_moves(kernel_input).schema
        return kernels.run_per_group(
            kernel_input, ["position"], kernels.move_in_order, schema
        )

    def advance(self, state: DataFrame, applied_moves: DataFrame) -> DataFrame:
        final_ids = get_final_ids(applied_moves)
        updated = final_ids.filter("final_id IS NOT NULL").selectExpr(
            "final_id AS id", "origin"
        )
        return union_all([state.join(final_ids, "origin", "left_anti"), updated])
