"""Resolve key conflicts between ordered requests, with the same result as serial execution.

A request's outcome depends on the outcomes of earlier requests, through dependency chains of any
length. Three exact strategies alternate until the pending requests fit in a single task:

* Use joins to accept requests that don't conflict with any earlier pending request.
* Use joins to drop requests that fail regardless of other outcomes. This resolves a hot key whose
  owner doesn't change.
* Partition the rest into connected components that share no keys, split those into slices of
  bounded size, and replay the slices in parallel. This handles dependency chains and hot keys
  whose owner changes repeatedly.
"""

import itertools
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rollbook.operators.components import connected_components
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.timeline import ChunkedWindow, max_before, sum_before
from rollbook.session import group_rows
from rollbook.sources.scratch import materialize_to_parquet

# Maximum slice replays per round before the remaining requests go back to the join strategies.
_MAX_ITERATIONS = 32


class ConflictResolver(Protocol):
    """Conflict rules for one request type. Rows with the same `position` form one request."""

    def drop_hopeless(self, pending: DataFrame, state: DataFrame) -> DataFrame:
        """Drop requests that fail regardless of the outcome of earlier pending requests."""

    def links(self, pending: DataFrame, state: DataFrame) -> DataFrame:
        """Return edges `a`, `b` between resources used at each `position`; one `a` per request."""

    def accept(self, requests: DataFrame, state: DataFrame) -> DataFrame:
        """Evaluate mutually independent requests and return those that succeed."""

    def at_best(self, pending: DataFrame) -> DataFrame:
        """Return all pending requests as successes, as an initial estimate of their effect."""

    def replay(
        self, requests: DataFrame, state: DataFrame, assumed: DataFrame | None
    ) -> DataFrame:
        """Replay the requests in each `group` in order and return those that succeed.

        A group is identified by its first position. Its initial state is `state` updated with the
        `assumed` successes that precede the group.
        """

    def advance(self, state: DataFrame, successes: DataFrame) -> DataFrame:
        """Apply the successful requests and return the updated state."""


def resolve_conflicts(
    contest: ConflictResolver, pending: DataFrame, state: DataFrame
) -> DataFrame:
    """Return the pending requests that succeed when applied in order, starting from `state`."""
    max_rows = group_rows(pending.sparkSession)
    results = []
    pending, pending_count = materialize_to_parquet(pending)
    for strategy in itertools.cycle(
        (_resolve_unblocked_requests, _resolve_slices_in_parallel)
    ):
        if pending_count <= max_rows:
            break
        resolved, successes = strategy(contest, pending, state)
        successes, _ = materialize_to_parquet(successes)
        results.append(successes)
        state, _ = materialize_to_parquet(contest.advance(state, successes))
        unresolved = lookup_join(
            pending, resolved.select("position"), "position", "left_anti"
        )
        pending, pending_count = materialize_to_parquet(
            contest.drop_hopeless(unresolved, state)
        )

    # The row count check above guarantees that the remaining requests fit in a single task.
    successes, _ = materialize_to_parquet(
        contest.replay(pending.withColumn("group", lit(0)), state, None)
    )
    return union_all([*results, successes])


def _resolve_unblocked_requests(
    contest: ConflictResolver, pending: DataFrame, state: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requests with no earlier conflicting request, and the successes among them."""
    accesses = contest.links(pending, state).selectExpr(
        "position", "explode(array(a, b)) AS thing"
    )
    first_accesses = accesses.groupBy("thing").agg(F.min("position").alias("head"))
    unblocked, _ = materialize_to_parquet(
        lookup_join(accesses, first_accesses, "thing")
        .groupBy("position")
        .agg(F.min("head").alias("head"))
        .filter("head = position")
        .select("position")
    )
    return unblocked, contest.accept(
        lookup_join(pending, unblocked, "position", "left_semi"), state
    )


def _resolve_slices_in_parallel(
    contest: ConflictResolver, pending: DataFrame, state: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replay slices speculatively; return the confirmed requests and the successes among them.

    Each iteration replays all slices in parallel, assuming an outcome for the preceding requests:
    initially that all succeed, then the previous iteration's results. A slice is confirmed if all
    earlier slices in its component matched the assumption, since its initial state was then
    correct. An incorrect initial state rarely propagates to the end of a slice, so this usually
    converges in a few iterations. In the worst case, each iteration confirms one more slice.
    """
    slices, _ = materialize_to_parquet(_assign_slices(contest.links(pending, state)))
    requests = lookup_join(
        pending, slices.select("position", "group"), "position", "inner"
    )
    assumed = None if slices.filter("slice > 0").isEmpty() else contest.at_best(pending)
    for _ in range(_MAX_ITERATIONS):
        successes, _ = materialize_to_parquet(contest.replay(requests, state, assumed))
        combined = successes if assumed is None else union_all([successes, assumed])
        mismatches = combined.groupBy(*combined.columns).count().filter("count = 1")
        first_mismatches = (
            lookup_join(mismatches, slices, "position", "inner")
            .groupBy("component")
            .agg(F.min("group").alias("last_confirmed"))
        )
        unconfirmed, unconfirmed_count = materialize_to_parquet(
            lookup_join(slices, first_mismatches, "component", "inner").filter(
                "group > last_confirmed"
            )
        )
        if not unconfirmed_count:
            break
        assumed = successes
    confirmed = slices.join(unconfirmed, "position", "left_anti")
    return confirmed, lookup_join(successes, unconfirmed, "position", "left_anti")


def _assign_slices(edges: DataFrame) -> DataFrame:
    """Assign each request `position` a `component`, `slice` and `group` (the slice's start).

    Requests too large for a single task, and later requests in the same component, are excluded
    and left to the join strategies.
    """
    max_rows = group_rows(edges.sparkSession)
    edges, _ = materialize_to_parquet(edges)
    components = connected_components(edges.select("a", "b")).toDF("a", "component")
    requests = edges.groupBy("position", "a").agg(count("*").alias("size"))
    requests, request_count = materialize_to_parquet(
        lookup_join(requests, components, "a").selectExpr(
            "position", "size", "coalesce(component, a) AS component"
        )
    )
    with_offsets = ChunkedWindow(
        requests, ["component"], ["position"], request_count
    ).scan(requests, cheap=True, ahead=sum_before("size"), largest=max_before("size"))
    sliced, _ = materialize_to_parquet(
        with_offsets.filter(f"greatest(size, largest) <= {max_rows}").selectExpr(
            "position", "component", f"ahead DIV {max_rows} AS slice"
        )
    )
    slice_starts = sliced.groupBy("component", "slice").agg(
        F.min("position").alias("group")
    )
    return lookup_join(sliced, slice_starts, ["component", "slice"])
